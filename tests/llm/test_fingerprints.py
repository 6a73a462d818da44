"""Test prefix hashes against direct string comparisons."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records, rows_of
from vouchguard.llm.fingerprints import (
    common_extensions,
    fingerprint,
    likeness,
    span_hashes,
)


def test_fingerprints_match_iff_texts_match(spark):
    long_text = random_text(1, 120_000)
    rows = edge_case_rows() + list(
        enumerate(
            [
                long_text,
                long_text[:300_000] + "?" + long_text[300_001:],
                "\0",
                "\0\0",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint").withColumn(
        "fingerprint", fingerprint()
    )
    pairs = {
        (text or "", digest)
        for text, digest in rows_of(docs.select("text", "fingerprint"))
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert max(len(digest) for _, digest in pairs) < 1300


def test_similarity_is_within_20_percent_of_prefix_and_suffix_overlap(spark):
    text = random_text(2, 500)
    other_text = random_text(3, 500)
    pairs = [
        (text, text[:offset] + other_text[offset:]) for offset in range(0, 3000, 170)
    ] + [(text, text[offset:]) for offset in (1, 900)]
    pairs += [
        (text, text[:999] + "!" + text[1000:]),
        ("aaaa", "aaaaaa"),
        (text, text),
        ("", ""),
        ("", "a"),
        ("a", "b"),
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    for left, right, actual in rows_of(
        df.withColumn("found", likeness(fingerprint("one"), fingerprint("other")))
    ):
        overlap = len(commonprefix([left, right])) + len(
            commonprefix([left[::-1], right[::-1]])
        )
        overlap_ratio = (
            1
            if left == right
            else min(overlap, len(left), len(right)) / max(len(left), len(right))
        )
        assert 0.8 * overlap_ratio <= actual <= overlap_ratio
        assert (actual == 1) == (left == right)


def test_span_hashes_match_iff_substrings_match(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé🙂", k=40)) for _ in range(6)] + [None]
    rows = [
        (text, [(rng.randrange(45), rng.randrange(45)) for _ in range(150)])
        for text in texts
    ] + [("a", None)]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    pairs = {
        ((row["text"] or "")[span["start"] : span["end"]], digest)
        for row in collect_records(
            df.withColumn("hashes", span_hashes("text", F.col("spans")))
        )
        for span, digest in zip(row["spans"] or [], row["hashes"], strict=True)
    }
    assert (
        len(pairs)
        == len({span for span, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_common_extensions_match_direct_comparison(spark):
    rng = random.Random(1)
    long_text = random_text(4, 60_000)
    texts = ["".join(rng.choices("aaaaaaé", k=60)) for _ in range(12)]
    rows = [
        (
            text,
            rng.choice(texts),
            [(rng.randrange(65), rng.randrange(65)) for _ in range(40)],
        )
        for text in texts
    ]
    rows += [
        (long_text, f"ab{long_text[:-7]}", [(0, 2), (5, 7), (0, 0)]),
        (None, "a", [(0, 0)]),
        ("a", "a", []),
    ]
    df = spark.createDataFrame(
        rows, "one string, other string, places array<struct<left: long, right: long>>"
    )
    for row in collect_records(
        df.withColumn("found", common_extensions("one", "other", F.col("places")))
    ):
        suffix_pairs = [
            [(row["one"] or "")[offsets["left"] :], row["other"][offsets["right"] :]]
            for offsets in row["places"]
        ]
        assert row["found"] == [len(commonprefix(pair)) for pair in suffix_pairs]


def test_empty_input_produces_no_fingerprints(spark):
    assert rows_of(documents(spark, []).select(fingerprint())) == []
