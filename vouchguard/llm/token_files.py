"""Token ids packed into Arrow files of fixed-length sequences that training jobs can memory-map.

A dataset is a directory of Arrow IPC files plus a ``manifest`` Parquet table that lists them in order.
Each row of a file is one sequence:

* ``input_ids``: a fixed-size list of token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
* ``attention_mask``: a fixed-size list that is false only for the padding in a file's last sequence;
* ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets.

Documents are packed contiguously and can span sequences but not files. Each task attempt writes to a
unique file name and readers only use files in the manifest, so executor loss cannot corrupt the dataset.
"""

import os
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from vouchguard.llm.arrays import (
    as_binary,
    offsets_from_sizes,
    range_indices,
    slices,
    split_between,
)
from vouchguard.llm.columns import sanitize_text
from vouchguard.llm.vocabularies import CHUNKED_BYTES, build_byte_pair_table
from vouchguard.operators.skew import get_shuffle_partitions, with_tie_breaker
from vouchguard.sources.files import FileStore
from vouchguard.sources.tables import write_table

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "part int, file string, n_documents long, n_tokens long, n_sequences long"
)

_SEQUENCES_PER_BATCH = 256
_CHUNKS_PER_CALL = 512

# Final bytes of UTF-8 whitespace characters, plus control characters.
_WHITESPACE_END_BYTES = [
    *range(0x21),
    *range(0x80, 0x8B),
    0x8E,
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]


class _Encoder:
    """Wrapper around ``tokenizers`` that encodes each distinct word once when that provably gives the same ids."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self.dtype = np.dtype(
            np.uint16 if len(self._token_bytes) <= 1 << 16 else np.uint32
        )

        # The ByteLevel regex always ends a word before a space or punctuation, and has no lookbehind.
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        self._splits_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and isinstance(model, models.BPE)
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not (tokenizer.normalizer or pre_tokenizer.add_prefix_space)
            and not (
                model.continuing_subword_prefix
                or model.end_of_word_suffix
                or model.dropout
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        )
        self._may_part = np.zeros((256, 256), bool)
        self._may_part[
            np.setdiff1d(np.arange(256), _WHITESPACE_END_BYTES), ord(" ")
        ] = True
        self._may_part[np.ix_(list(ascii_letters.encode()), list(b"\n!#$%&*,.:;?"))] = (
            True
        )
        self._may_part &= ~build_byte_pair_table(
            token.content for token in added_tokens.values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._splits_words:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), offsets_from_sizes(
                np.array([len(text_ids) for text_ids in ids])
            )
        chunks = split_between(texts, self._may_part)
        ids_per_chunk = self._encode_distinct(chunks.vocabulary).take(chunks.codes)
        return (
            ids_per_chunk.values.to_numpy(),
            ids_per_chunk.offsets.to_numpy()[chunks.offsets],
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(
            self._tokenizer.encode_batch_fast([text], **options)[0].ids, self.dtype
        )

    def _encode_distinct(self, chunks: pa.Array) -> pa.ListArray:
        starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        batches = (
            chunks[start : start + _CHUNKS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
            for start in starts
        )
        ids = np.concatenate([np.empty(0, self.dtype), *map(self._ids, batches)])
        offsets = np.searchsorted(
            offsets_from_sizes(self._token_bytes[ids]),
            offsets_from_sizes(pc.binary_length(chunks).to_numpy()),
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    doc_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), "right"
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded)) < len(ids), length
        ),
        "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(
            doc_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
        ),
    }
    return pa.record_batch(columns)


def _pack_sequences(
    docs: Iterable[pa.RecordBatch], encoder: _Encoder, end_id: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack the ids into batches of sequences. Only the last batch may be partial."""
    batch_tokens = length * _SEQUENCES_PER_BATCH
    ids = np.empty(0, encoder.dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in (
        doc_batch[row_slice]
        for doc_batch in docs
        for row_slice in slices(doc_batch["text"], CHUNKED_BYTES)
    ):
        encoded, offsets = encoder.encode(batch["text"])
        doc_ends = np.concatenate(
            [doc_ends, len(ids) + offsets[1:] + np.arange(1, len(offsets))]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        ids = np.concatenate([ids, np.insert(encoded, offsets[1:], end_id)])
        while len(ids) >= batch_tokens:
            num_docs = int(np.searchsorted(doc_ends, batch_tokens, "right"))
            yield _build_sequence_batch(
                ids[:batch_tokens], doc_ids[:num_docs], doc_ends[:num_docs], length
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[num_docs:]
            doc_ends = doc_ends[num_docs:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, length)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory path or URI to a filesystem and a path within it. Local files are memory-mapped."""
    if urlsplit(folder).scheme not in ("", "file"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(use_mmap=True), (
        fs.FileSystem.from_uri(folder)[1] if urlsplit(folder).scheme else folder
    )


def _write_file(
    folder: str,
    definition: str,
    end_id: int,
    length: int,
    docs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_docs := next(docs, None)) is None:
        return
    batches = _pack_sequences(
        chain([first_docs], docs), _Encoder(definition), end_id, length
    )
    first_batch = next(batches)
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    totals = np.zeros(3, np.int64)
    with filesystem.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            totals += (
                len(batch["doc_ids"].values),
                batch["attention_mask"].values.true_count,
                len(batch),
            )
    counts = dict(
        zip(("n_documents", "n_tokens", "n_sequences"), totals[:, None], strict=True)
    )
    yield pa.record_batch(
        {"part": pa.array([partition_id], pa.int32()), "file": [name]} | counts
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, ordered by ``doc_id``, and return the manifest.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are added. A null or empty text
    produces only ``end_id``. Null document ids sort first, ties on ``doc_id`` are broken by a hash of the text,
    duplicate rows are preserved, and other columns are ignored. Executors must be able to access ``path`` via
    ``pyarrow.fs``. Writing again overwrites the manifest, leaving the earlier files unreferenced.
    """
    folder = FileStore(docs.sparkSession, path).address(path)
    write = partial(
        _write_file,
        folder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        sequence_length,
    )
    texts_df = with_tie_breaker(
        docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"], "copy"
    )
    partitioned_df = texts_df.repartitionByRange(
        "doc_id", F.xxhash64("text"), "copy"
    ).drop("copy")
    sorted_df = partitioned_df.sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    ).withColumn("text", sanitize_text())
    # An unpartitioned window is safe here because there is only one row per task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"first_{unit}": F.zeroifnull(F.sum(f"n_{unit}s").over(preceding_window))
        for unit in ("token", "sequence")
    }
    return write_table(
        sorted_df.mapInArrow(write, _MANIFEST_SCHEMA).withColumns(offset_cols),
        f"{path}/{_MANIFEST}",
    )


def _iter_documents(
    reader: pa.ipc.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    carryover_ids = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        rows = range_indices(batch["doc_ends"].offsets.to_numpy())
        ends = (
            len(carryover_ids)
            + rows * batch["input_ids"].type.list_size
            + batch["doc_ends"].values.to_numpy()
        )
        offsets = np.concatenate([[0], ends])
        ids = np.concatenate(
            [carryover_ids, batch["input_ids"].values.to_numpy()], dtype="<u4"
        )
        columns = {
            "doc_id": batch["doc_ids"].values,
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            columns | {"ids": as_binary(ids, offsets).cast(pa.binary())}
        )
        carryover_ids = ids[offsets[-1] :]
        start = start + offsets[-1]


def _read_files(
    folder: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in entries):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
            yield from _iter_documents(pa.ipc.open_file(source), entry["first_token"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` includes the end-of-document id and is encoded as little-endian uint32 values.
    """
    manifest_df = spark.read.parquet(f"{path}/{_MANIFEST}").repartitionById(
        get_shuffle_partitions(spark), "part"
    )
    read = partial(_read_files, FileStore(spark, path).address(path))
    return manifest_df.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequences:
    """Random access to a dataset's sequences, for use by training data loaders."""

    def __init__(self, path: str) -> None:
        self._system, self._path = _resolve_filesystem(path)
        manifest = pq.read_table(
            f"{self._path}/{_MANIFEST}", filesystem=self._system
        ).sort_by("part")
        self._names = manifest["file"].to_pylist()
        self._firsts = offsets_from_sizes(manifest["n_sequences"].to_numpy()).tolist()

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. Both are zero-copy views for local files."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = bisect_right(self._firsts, index) - 1
        batch_index, row_index = divmod(
            index - self._firsts[file_index], _SEQUENCES_PER_BATCH
        )
        with self._system.open_input_file(
            f"{self._path}/{self._names[file_index]}"
        ) as source:
            sequence = (
                pa.ipc.open_file(source).get_batch(batch_index).slice(row_index, 1)
            )
        return (
            sequence["input_ids"].flatten().to_numpy(),
            sequence["attention_mask"].flatten(),
        )
