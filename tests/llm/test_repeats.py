"""Test suffix arrays, longest previous factors and substring deduplication against brute-force searches."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    replace_random_words,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    in_order,
    largest_partition_share,
    physical_plan,
    collect_records,
    rows_of,
)
from vouchguard.llm.repeats import remove_repeats, strip_repeats
from vouchguard.llm.suffix_arrays import longest_previous_factors, previous_smaller


def brute_force_removals(rows, min_length):
    """Yield (ID, byte count, removed spans, retained bytes) per row by indexing each window's earliest document."""
    ranked_rows = [
        (np.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for rank, _, data in sorted(ranked_rows, key=lambda row: row[0]):
        for start in range(len(data) - min_length + 1):
            first_rank_by_window.setdefault(data[start : start + min_length], rank)
    for rank, doc_id, data in ranked_rows:
        spans = []
        for start in range(len(data) - min_length + 1):
            if first_rank_by_window[data[start : start + min_length]] < rank:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_length,
                    )
                )
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )


def spark_removals(docs, min_length, **options):
    return in_order(
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["removed"]],
            row["kept"] or b"",
        )
        for row in collect_records(remove_repeats(docs, min_length, **options))
    )


def repeated_passage_rows():
    """Return exact and edited duplicates, substrings in varied contexts, periodic texts, and passages near 50 bytes."""
    rng = random.Random(0)
    base = random_text(20, 300)
    passage = random_text(21, 30)
    texts = (
        [base] * 40
        + [replace_random_words(base, seed, 9) for seed in range(12)]
        + ["ab" * size for size in (24, 25, 26, 900)]
    )
    texts += [
        f"{random_text(seed, 9)} {passage[: rng.choice([35, 200])]} {random_text(seed % 7, 9)}"
        for seed in range(100, 170)
    ]
    texts += [f"<{'0123456789' * 6:.{size}}>" for size in (49, 49, 50, 50, 51)] + [
        passage[:30],
        passage[30:],
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=80))
def test_previous_smaller_values(values):
    expected = [
        max((index for index in range(end) if values[index] < value), default=-1)
        for end, value in enumerate(values)
    ]
    assert (
        previous_smaller(np.array(values, int), np.arange(len(values))).tolist()
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"aaaaaaa", b"\xffb"]), min_size=40, max_size=60
    ),
    st.integers(8, 40),
)
def test_longest_previous_factors(parts, depth):
    data = b"".join(parts)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    expected = [
        max(
            (
                len(commonprefix([window, previous]))
                for previous in set(windows[:start])
            ),
            default=0,
        )
        for start, window in enumerate(windows)
    ]
    positions = np.arange(len(data))
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), positions, positions < len(windows), depth
    )
    assert actual[: len(windows)].tolist() == expected


@pytest.mark.parametrize("length", [8, 50, 100])
def test_small_blocks_with_salted_anchors_match_brute_force(spark_at_scale, length):
    rows = repeated_passage_rows()
    actual = spark_removals(
        documents(spark_at_scale, rows), length, block_bytes=4000, max_copies=4
    )
    assert actual == in_order(brute_force_removals(rows, length))


def test_long_periodic_texts_with_salted_anchors_match_brute_force(spark):
    rows = [
        (doc_id, f"{doc_id} " + "again " * (30_000 + doc_id) + random_text(doc_id, 20))
        for doc_id in range(8)
    ]
    actual = spark_removals(
        documents(spark, rows), 50, block_bytes=100_000, max_copies=64
    )
    assert actual == in_order(brute_force_removals(rows, 50))


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_rows() + repeated_passage_rows()
    assert spark_removals(documents(spark, rows), 50) == in_order(
        brute_force_removals(rows, 50)
    )


@pytest.mark.parametrize(
    "repeated",
    [(500, f"{random_text(21, 30)} {random_text(22, 9)}"), (None, None)],
    ids=["text", "null"],
)
def test_heavily_duplicated_row_does_not_skew_partitions(spark_at_scale, repeated):
    rows = (
        repeated_passage_rows()
        + [repeated] * 1500
        + [(repeated[0], random_text(22, 9))]
    )
    docs = with_conflicting_columns(
        documents(spark_at_scale, rows), "row_id", "bytes", "copies"
    )
    assert spark_removals(docs, 50, block_bytes=20_000) == in_order(
        brute_force_removals(rows, 50)
    )
    stripped_df = strip_repeats(docs, block_bytes=20_000)
    assert stripped_df.dtypes == docs.dtypes
    assert largest_partition_share(stripped_df) < 0.4


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, ""), (2, "short"), (3, "short")]]
)
def test_handles_empty_input_and_texts_below_min_length(spark, rows):
    assert spark_removals(documents(spark, rows), 50) == list(
        brute_force_removals(rows, 50)
    )


def test_strip_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = random_text(5, 60)
    rows = [
        (1, f"ä{passage}é"),
        (2, f"one Ĥ{passage}è two"),
        (3, passage),
        (4, None),
        (5, " "),
        (6, random_text(6, 60)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "age", "kept", "removed")
    docs = docs.withColumn("n_chars", F.length("text"))
    stripped_df = strip_repeats(docs)
    assert stripped_df.dtypes == docs.dtypes
    expected = [rows[0], (2, "one Ĥè two"), *rows[3:]]
    actual = rows_of(
        stripped_df.filter("kept = 'extra'").select("doc_id", "text", "n_chars")
    )
    assert actual == [(doc_id, text, text and len(text)) for doc_id, text in expected]
    assert remove_repeats(docs).filter("size(removed) > 0").count() == 2


def test_texts_are_shuffled_once(spark, tmp_path):
    documents(spark, repeated_passage_rows()).write.parquet(str(tmp_path / "docs"))
    result_df = remove_repeats(
        spark.read.parquet(str(tmp_path / "docs")), block_bytes=4000
    )
    result_df.collect()
    plan = physical_plan(result_df).partition("Initial Plan")[0]
    assert [
        plan.count(node) for node in ("FileScan", "ReusedExchange", "- Exchange")
    ] == [1, 2, 6]
