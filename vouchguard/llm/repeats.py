"""Remove substrings that also occur in an earlier document, using longest-previous-factor arrays.

A global suffix array would be many times larger than the corpus. A match of ``min_length`` bytes requires
a common prefix, so :mod:`vouchguard.llm.anchors` partitions the suffixes into independently sorted buckets
and skips those whose prefix is provably unique. Bytes are removed wherever the longest previous factor
reaches ``min_length``. Hashes are only used for bucketing; matches are verified byte for byte.

Documents are shuffled into blocks once, and Spark reuses that shuffle in each of three passes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchguard.llm.anchors import MESSAGE_SCHEMA, AnchorRouter, window_start_mask
from vouchguard.llm.arrays import (
    TextBuffer,
    as_binary,
    to_text_buffer,
    offsets_from_sizes,
    range_indices,
    ranges,
)
from vouchguard.llm.columns import WORD, byte_count, locator, row_struct
from vouchguard.llm.suffix_arrays import WORD_BYTES, longest_previous_factors
from vouchguard.operators.joins import lookup_join
from vouchguard.operators.skew import get_shuffle_partitions
from vouchguard.workspace import store

# A piece is a byte range of a block. ``bytes`` is set for pending candidates and null for confirmed repeats.
# If ``shifts`` is set, the row represents identical pieces at those offsets from its ``start`` and ``end``.
_PIECES_SCHEMA = "bucket int, block long, start long, end long, age long, bytes binary, is_salted boolean, shifts array<long>"
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)

_BUCKETS_PER_BLOCK = 2

# Approximate per-row overhead in a block, excluding the text.
_ROW_BYTES = 32

Key = tuple[pa.Scalar, ...]


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that text offsets stay valid across passes."""
    return block.sort_by([("age", "ascending"), ("text", "ascending")])


def _block_texts(block: pa.Table) -> TextBuffer:
    return to_text_buffer(_sort_block(block.select(["age", "text"]))["text"])


def _text_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _copy_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return as_binary(
        data[ranges(starts, ends - starts)], offsets_from_sizes(ends - starts)
    ).cast(pa.binary())


def _marked_runs(
    is_marked: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of marked bytes, split at text boundaries."""
    continues_run = np.zeros(len(is_marked) + 1, bool)
    continues_run[1:-1] = is_marked[1:] & is_marked[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(is_marked & ~continues_run[:-1]),
        np.flatnonzero(is_marked & ~continues_run[1:]) + 1,
    )


def _extract_candidate_pieces(
    routing: AnchorRouter, key: Key, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Extract a block's candidate repeats and assign each to the same bucket as its potential matches."""
    block = _sort_block(block.select(["age", "text"]))
    texts = to_text_buffer(block["text"])
    runs = routing.destinations(key[0].as_py(), texts, answers)
    ends = runs.ends + routing.length - 1
    return pa.table(
        {
            "bucket": ((runs.keys >> 1) % (_BUCKETS_PER_BLOCK * routing.blocks)).astype(
                np.int32
            ),
            "block": np.full(len(ends), key[0].as_py()),
            "start": runs.starts,
            "end": ends,
            "age": block["age"].take(_text_index_at(texts.offsets, runs.starts)),
            "bytes": _copy_ranges(texts.data, runs.starts, ends),
            "is_salted": runs.keys % 2 == 1,
            "shifts": pa.nulls(len(ends), pa.list_(pa.int64())),
        }
    )


def _deduplicate_windows(
    pieces: pa.Table, data: np.ndarray, starts: np.ndarray, length: int
) -> pa.Table:
    """Attach each window's bytes. Identical windows in a document have the same outcome, so they share one row."""
    window_bytes = np.lib.stride_tricks.sliding_window_view(data, length)[
        starts
    ].ravel()
    windows = as_binary(window_bytes, length * np.arange(len(starts) + 1)).cast(
        pa.binary()
    )
    keyed = pieces.select(["bucket", "block", "age", "start"]).append_column(
        "bytes", windows
    )
    deduplicated = keyed.group_by(
        ["bucket", "block", "age", "bytes"], use_threads=False
    ).aggregate([("start", "list")])
    zeros = np.zeros(len(deduplicated), np.int64)
    overrides = {
        "start": zeros,
        "end": zeros + length,
        "is_salted": zeros > 0,
        "shifts": deduplicated["start_list"],
    }
    return pa.table(
        dict(zip(deduplicated.column_names, deduplicated.columns, strict=True))
        | overrides,
        pieces.schema,
    )


def _find_repeats(length: int, rows: pa.Table) -> pa.Table:
    """Return a bucket's repeats, plus the first occurrences of its salted windows as new candidates."""
    confirmed = rows.filter(rows["bytes"].is_null())
    pieces = rows.filter(rows["bytes"].is_valid())
    if not len(pieces):
        return confirmed
    data, offsets = to_text_buffer(pieces["bytes"])
    piece_of_byte = range_indices(offsets)
    is_start = window_start_mask(offsets, length)
    doc_ranks = np.unique(pieces["age"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    is_repeat = (
        longest_previous_factors(data, doc_ranks[piece_of_byte], is_start, length)
        == length
    )

    def build_pieces(starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        piece_indices = _text_index_at(offsets, starts)
        base_offsets = (
            pieces["start"].to_numpy()[piece_indices] - offsets[piece_indices]
        )
        overrides = {
            "start": base_offsets + starts,
            "end": base_offsets + ends,
            "bytes": pa.nulls(len(ends), pa.binary()),
        }
        inherited = {
            name: pieces[name].take(piece_indices)
            for name in rows.column_names
            if name not in overrides
        }
        return pa.table(inherited | overrides, rows.schema)

    starts, ends = _marked_runs(is_repeat, offsets)
    results = [confirmed, build_pieces(starts, ends + length - 1)]
    if len(
        first_starts := np.flatnonzero(
            is_start & ~is_repeat & pieces["is_salted"].to_numpy()[piece_of_byte]
        )
    ):
        results.append(
            _deduplicate_windows(
                build_pieces(first_starts, first_starts + length),
                data,
                first_starts,
                length,
            )
        )
    return pa.concat_tables(results)


def _preserve_utf8_boundaries(is_removed: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Keep a UTF-8 character intact unless all of its bytes are marked for removal."""
    continuations = np.flatnonzero(data[1:] >> 6 == 0b10) + 1
    while len(
        split_points := continuations[
            is_removed[continuations] != is_removed[continuations - 1]
        ]
    ):
        is_removed[split_points] = is_removed[split_points - 1] = False
    return is_removed


def _remove_spans(
    whole_characters: bool, block: pa.Table, repeats: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    data, offsets = to_text_buffer(block["text"])
    max_ends = np.zeros(len(data), np.int64)
    np.maximum.at(max_ends, repeats["start"].to_numpy(), repeats["end"].to_numpy())
    is_removed = np.maximum.accumulate(max_ends) > np.arange(len(data))
    if whole_characters:
        is_removed = _preserve_utf8_boundaries(is_removed, data)
    starts, ends = _marked_runs(is_removed, offsets)
    text_starts = offsets[_text_index_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, offsets)
    kept_bytes = as_binary(
        data[~is_removed], offsets - offsets_from_sizes(ends - starts)[span_offsets]
    ).cast(pa.binary())
    return pa.table(
        {
            "row": block["row"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pc.if_else(block["text"].is_valid(), kept_bytes, None),
        }
    )


def _remove_repeats_by_block(
    docs: DataFrame, routing: AnchorRouter, whole_characters: bool
) -> DataFrame:
    """Find and remove repeated substrings. Rows with the same id and text are assigned to the same block."""
    n_blocks = routing.blocks
    n_partitions = min(n_blocks, get_shuffle_partitions(docs.sparkSession))

    def group_round_robin(df: DataFrame, key: str) -> GroupedData:
        """Group by a small integer key. Round-robin assignment balances tasks better than hash partitioning."""
        return (
            df.withColumn(key, F.col(key).cast("int"))
            .repartitionById(n_partitions, key)
            .groupBy(key)
        )

    def find_bucket_repeats(rows: pa.Table) -> pa.Table:
        return _find_repeats(routing.length, rows)

    with_blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
            "age"
        ),
        F.col("text").cast("binary"),
        row_struct(docs.drop("text")).alias("row"),
    )
    by_block = group_round_robin(with_blocks, "block")
    announcements = by_block.applyInArrow(
        lambda key, block: routing.announce(key[0].as_py(), _block_texts(block)),
        MESSAGE_SCHEMA,
    )
    answers = group_round_robin(announcements, "receiver").applyInArrow(
        lambda key, messages: routing.answer(key[0].as_py(), messages), MESSAGE_SCHEMA
    )
    pieces = by_block.cogroup(group_round_robin(answers, "receiver")).applyInArrow(
        partial(_extract_candidate_pieces, routing), _PIECES_SCHEMA
    )

    # Repartition the first occurrences from salted buckets by content hash to compare them in a second sort.
    merge_bucket = F.expr(
        f"pmod(if(bytes IS NULL, block, xxhash64(bytes)), {n_blocks})"
    )
    partial_results = (
        group_round_robin(pieces, "bucket")
        .applyInArrow(find_bucket_repeats, _PIECES_SCHEMA)
        .withColumn("bucket", merge_bucket)
    )
    repeats = (
        group_round_robin(partial_results, "bucket")
        .applyInArrow(find_bucket_repeats, _PIECES_SCHEMA)
        .selectExpr(
            "block", "start", "end", "explode(coalesce(shifts, array(0L))) AS shift"
        )
        .selectExpr("block", "start + shift AS start", "end + shift AS end")
    )

    schema = StructType(
        [with_blocks.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return by_block.cogroup(group_round_robin(repeats, "block")).applyInArrow(
        partial(_remove_spans, whole_characters), schema
    )


def _deduplicate_substrings(
    docs: DataFrame,
    min_length: int,
    whole_characters: bool,
    block_bytes: int,
    max_copies: int,
) -> DataFrame:
    """Return each ``row`` without its text, plus the columns described in :func:`remove_repeats`."""
    if min_length < WORD_BYTES:
        raise ValueError(f"A repeat must have at least {WORD_BYTES} bytes")
    sizes_by_id = docs.groupBy("doc_id").agg(
        F.sum(byte_count()).alias("bytes"), F.count("*").alias("copies")
    )
    exceeds_block = f"copies > 1 AND bytes + {_ROW_BYTES} * copies > {block_bytes}"
    total_bytes, n_hot_keys = sizes_by_id.selectExpr(
        "nvl(sum(bytes), 0)", f"count_if({exceeds_block})"
    ).first()
    # An anchor present in every block sends one record per block to its registry. Capping the block
    # count keeps that volume comparable to the registry's normal load.
    n_blocks = max(
        min(math.ceil(total_bytes / block_bytes), math.isqrt(total_bytes) // 4), 1
    )
    routing = AnchorRouter(min_length, n_blocks, max_copies)
    if not n_hot_keys:
        return _remove_repeats_by_block(docs, routing, whole_characters)

    # Duplicates of a row could overflow a block, so process distinct rows and join the results back.
    keyed = docs.select(
        locator().alias("locator"),
        "doc_id",
        "text",
        row_struct(docs.drop("text")).alias("row"),
    )
    processed = _remove_repeats_by_block(
        keyed.drop("row").dropDuplicates(["locator"]), routing, whole_characters
    )
    results = store(
        processed.select("row.locator", *StructType.fromDDL(_RESULT_SCHEMA).names)
    )
    rows = store(
        keyed.select("locator", "row", F.monotonically_increasing_id().alias("row_id"))
    )
    return lookup_join(
        rows, results, ["locator"], spread_by="row_id", how="inner"
    ).drop("locator", "row_id")


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 1 << 21,
    max_copies: int = 1024,
) -> DataFrame:
    """Replace ``text`` with its ``n_bytes``, the ``removed`` UTF-8 byte spans, and the ``kept`` bytes.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs in a document with a
    smaller ``doc_id``. Matching uses the original texts. Repeats within a text or between rows with the same
    id are preserved, and null ids sort last. ``kept`` is null for null text. ``block_bytes`` and
    ``max_copies`` bound task memory and do not affect the result. Duplicate rows are all preserved
    and get the same result, regardless of their count.
    """
    result_columns = StructType.fromDDL(_RESULT_SCHEMA).names
    return _deduplicate_substrings(
        docs.drop(*result_columns), min_length, False, block_bytes, max_copies
    ).select("row.*", *result_columns)


def strip_repeats(
    docs: DataFrame,
    min_length: int = 100,
    block_bytes: int = 1 << 21,
    max_copies: int = 1024,
) -> DataFrame:
    """Return the documents with the repeats found by :func:`remove_repeats` removed from their text.

    Partially matched characters are preserved. Documents that lose all their words are dropped; those with
    no removals are unchanged, even if the text is null. ``n_chars``, if present, is updated for modified texts.
    """
    deduplicated = _deduplicate_substrings(
        docs, min_length, True, block_bytes, max_copies
    )
    is_modified = F.size("removed") > 0
    text = F.col("kept").cast("string")
    columns = {name: F.col("row")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    return deduplicated.filter(~is_modified | text.rlike(WORD)).select(
        *(column.alias(name) for name, column in columns.items())
    )
