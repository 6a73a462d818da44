"""Test variable-length best-fit packing with hand-computed cases and checks for lost or overlapping tokens."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import edge_case_rows, documents, with_conflicting_columns, words
from tests.support import collect_records, rows_of
from vouchguard.llm.packing import (
    best_fit_decreasing,
    pack_sequences,
    packing_summary,
    training_costs,
)

COSTS = training_costs((128, 256, 512, 1024), overhead=16, attention_parity=4096)


def assert_valid_packing(packed_df, doc_sizes):
    """Assert that every token of the (doc_id, size) pairs is packed once and each sequence has minimal length."""
    chunks = collect_records(packed_df)
    expected = [
        (doc_id, start, min(size - start, 1024))
        for doc_id, size in doc_sizes
        for start in range(0, max(size, 1), 1024)
    ]
    assert Counter(
        (chunk["doc_id"], chunk["doc_offset"], chunk["n_tokens"]) for chunk in chunks
    ) == Counter(expected)
    sequences = defaultdict(list)
    for chunk in chunks:
        assert (chunk["sequence_id"] is None) == (chunk["n_tokens"] == 0)
        sequences[chunk["sequence_id"]].append(chunk)
    sequences.pop(None, None)
    for sequence in sequences.values():
        n_tokens = 0
        for chunk in sorted(sequence, key=lambda chunk: chunk["sequence_offset"]):
            assert chunk["sequence_offset"] == n_tokens
            n_tokens += chunk["n_tokens"]
        assert {chunk["sequence_length"] for chunk in sequence} == {
            min(length for length in COSTS if length >= n_tokens)
        }


def test_item_is_assigned_to_best_fit_bin_not_first_fit():
    assert best_fit_decreasing([1, 4, 5, 8], {10: 1}) == (
        [1, 1, 1, 0],
        [9, 5, 0, 0],
        [10, 10],
    )


def test_new_bins_use_cheapest_length_and_shrink_to_fit():
    assert best_fit_decreasing([300] * 6, COSTS).lengths == [1024, 1024]
    assert best_fit_decreasing([256] * 4, COSTS).lengths == [256] * 4
    assert best_fit_decreasing([6, 6], {6: 6, 10: 7}).lengths == [6, 6]


def test_variable_lengths_cost_less_than_fixed_max_length():
    rng = random.Random(0)
    sizes = sorted(min(int(rng.lognormvariate(4.5, 1)) + 1, 1024) for _ in range(3000))
    variable_lengths, fixed_lengths = (
        best_fit_decreasing(sizes, costs).lengths
        for costs in (COSTS, {1024: COSTS[1024]})
    )
    assert sum(map(COSTS.get, variable_lengths)) < 0.95 * sum(
        map(COSTS.get, fixed_lengths)
    )


def test_grouped_packing_has_low_padding_and_is_independent_of_partitioning(
    spark, spark_at_scale
):
    rng = random.Random(1)
    doc_sizes = [(doc_id, int(rng.lognormvariate(5, 1.2))) for doc_id in range(3000)]
    doc_sizes += [(0, 77)] * 1500 + [(-1, 1024), (-2, 2048)]
    packed_df, packed_at_scale_df = (
        pack_sequences(
            session.createDataFrame(doc_sizes, "doc_id long, n long"),
            COSTS,
            F.col("n"),
            group_size=500,
        )
        for session in (spark, spark_at_scale)
    )
    assert_valid_packing(packed_df, doc_sizes)
    assert rows_of(packed_df) == rows_of(packed_at_scale_df)
    total_padding, total_tokens = (
        packing_summary(packed_df).select(F.sum("padding"), F.sum("tokens")).first()
    )
    assert total_tokens == sum(size for _, size in doc_sizes)
    assert total_padding < 0.02 * total_tokens


def test_edge_case_rows_are_packed_by_word_count(spark):
    rows = edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "doc_offset", "group"
    )
    assert_valid_packing(
        pack_sequences(docs, COSTS),
        [(doc_id, len(words(text))) for doc_id, text in rows],
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_sequences(documents(spark, []), COSTS).isEmpty()
