"""Test source mixing: token targets, scheduling and block layout."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import in_order, physical_plan, collect_records, rows_of
from vouchguard.llm.mixing import (
    Recipe,
    cycling_weights,
    fixed_weights,
    mix_sources,
    mixed_documents,
    temperature_weights,
    sampled_token_counts,
    van_der_corput,
)

# Each document has 25 words. Sorted by name, the sources have weights 5, 2, 1 and 5.
SOURCES = ["B"] * 8 + ["a"] * 40 + ["é"] * 112 + [None] * 240
ROWS = [
    (doc_id, random_text(doc_id, 25), source) for doc_id, source in enumerate(SOURCES)
]
RECIPE = Recipe(cycling_weights((5, 2, 1)), budget=1.2, max_epochs=2, block_size=32)

# With a 12,000-word budget, "B" and then "a" hit the two-epoch cap; the other sources split the remainder 1:5.
TARGETS = {"B": 400, "a": 2000, "é": 1600, None: 8000}


@pytest.fixture(scope="module")
def mix(spark_at_scale):
    return mix_sources(documents(spark_at_scale, ROWS), RECIPE)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(
        collect_records(mix.pieces),
        key=lambda chunk: (chunk["slot"], chunk["block_offset"]),
    )


@pytest.mark.parametrize("slots", [1, 2, 7, 64, 100])
def test_van_der_corput_ranks_slots_in_bit_reversed_order(spark, slots):
    bit_reversed_order = sorted(range(slots), key=lambda slot: f"{slot:08b}"[::-1])
    points_df = spark.range(slots).select(
        van_der_corput("id", slots).alias("point"), "id"
    )
    assert rows_of(points_df) == list(enumerate(bit_reversed_order))


def test_each_source_meets_target_and_completes_epochs_in_order(mix):
    sampled_by_source = defaultdict(list)
    for row in collect_records(sampled_token_counts(mix)):
        assert row["target"] == pytest.approx(TARGETS[row["source"]])
        sampled_by_source[row["source"]].append(row["taken"])
    assert {
        source: sum(counts) for source, counts in sampled_by_source.items()
    } == TARGETS
    assert [set(sampled_by_source[source]) for source in TARGETS] == [
        {50},
        {50},
        {0, 25},
        {25, 50},
    ]


def test_blocks_are_full_except_last_per_source(pieces):
    tokens_by_slot, last_slots = Counter(), {}
    for chunk in pieces:
        assert chunk["block_offset"] == tokens_by_slot[chunk["slot"]]
        tokens_by_slot[chunk["slot"]] += chunk["length"]
        last_slots[chunk["source"]] = chunk["slot"]
    assert list(tokens_by_slot) == list(range(len(tokens_by_slot)))
    assert {slot for slot, n_tokens in tokens_by_slot.items() if n_tokens != 32} <= set(
        last_slots.values()
    )


def test_every_schedule_prefix_tracks_target_proportions(pieces):
    schedule = list({chunk["slot"]: chunk["source"] for chunk in pieces}.values())
    for source in TARGETS:
        source_mask = np.array([slot_source == source for slot_source in schedule])
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 3


def test_documents_are_shuffled_deterministically(spark, mix, pieces):
    doc_ids = [chunk["locator"]["doc_id"] for chunk in pieces if chunk["source"] == "é"]
    assert doc_ids != sorted(doc_ids)
    rerun_mix = mix_sources(documents(spark, ROWS[::-1], 2), RECIPE)
    columns = ["slot", "block_offset", "locator.doc_id", "doc_offset", "length"]
    assert rows_of(rerun_mix.pieces.select(columns)) == rows_of(
        mix.pieces.select(columns)
    )
    assert "Python" not in physical_plan(sampled_token_counts(rerun_mix))


def test_fixed_weights_with_custom_size_column(spark):
    docs = documents(
        spark,
        [(1, "", "x"), (2, "", "y"), (3, "", "z"), (4, "", None), (None, "", "x")],
    )
    mix = mix_sources(
        docs,
        Recipe(fixed_weights({"x": 1, "y": 1, "z": -1}), budget=0.25),
        size=F.col("doc_id") * 100,
    )
    assert rows_of(sampled_token_counts(mix).select("doc_id", "taken")) == [
        (None, 0),
        (1, 100),
        (2, 150),
        (3, 0),
        (4, 0),
    ]


def test_oversized_budget_samples_every_row_with_words_in_every_epoch(spark):
    rows = edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, rows), "slot", "epoch", "row_id", "weight"
    )
    mixed_df = mixed_documents(
        docs, Recipe(temperature_weights(0.5), budget=5, max_epochs=2)
    )
    assert mixed_df.columns == docs.columns
    actual = rows_of(mixed_df.filter("slot = 'extra'").select("doc_id", "text"))
    assert actual == in_order([row for row in rows if words(row[1])] * 2)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_samples_no_tokens_from_input_without_words(spark, rows):
    counts_df = sampled_token_counts(mix_sources(documents(spark, rows), RECIPE))
    assert rows_of(counts_df) == [
        (doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows
    ]
