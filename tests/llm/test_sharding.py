"""Tests for the Feistel permutation and for balanced, contiguous, deterministic shard assignment."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import edge_case_rows, documents, with_conflicting_columns
from tests.support import in_order, physical_plan, rows_of
from vouchguard.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 100, 101, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).select(
        "id", permutation.apply(F.col("id")).alias("position")
    )
    inverted_df = permuted_df.withColumn("back", permutation.invert(F.col("position")))
    ids, positions, restored_ids = zip(*rows_of(inverted_df), strict=True)
    assert sorted(positions) == list(ids) == list(restored_ids)


def test_permutation_supports_sizes_beyond_32_bits(spark):
    size = 10**11 + 3
    permutation = FeistelPermutation(size)
    df = spark.range(size - 200, size).select(
        "id", permutation.apply(F.col("id")).alias("position")
    )
    for row_id, position, restored_id in rows_of(
        df.withColumn("back", permutation.invert(F.col("position")))
    ):
        assert 0 <= position < size and restored_id == row_id


def test_permutation_is_uncorrelated_across_adjacent_ids_and_seeds(spark):
    columns = [
        FeistelPermutation(5000, seed).apply(F.col("id")).alias(f"seed{seed}")
        for seed in (0, 1)
    ]
    ids, seed0_positions, seed1_positions = np.array(
        rows_of(spark.range(5000).select("id", *columns))
    ).T
    correlations = np.corrcoef(
        [ids, seed0_positions, seed1_positions, np.roll(seed0_positions, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.06


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, spark_at_scale
):
    rows = edge_case_rows() + [(7, "a third of the rows")] * 10
    actual = rows_of(assign_shards(documents(spark, rows), 4))
    assert [row[:2] for row in actual] == in_order(rows)
    assert sorted(slot * 4 + shard for *_, shard, slot in actual) == list(
        range(len(rows))
    )
    assert rows_of(assign_shards(documents(spark_at_scale, rows[::-1], 5), 4)) == actual


def test_assign_shards_preserves_extra_columns_and_avoids_python_udfs(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a"), (2, "b")]), "shard", "position", "tie"
    )
    sharded_df = assign_shards(docs_df, 24)
    assert sharded_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    assert rows_of(sharded_df.select("position", "shard", "slot")) == [
        ("extra", 0, 0),
        ("extra", 1, 0),
    ]
    assert "Python" not in physical_plan(sharded_df)


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_write_shards_preserves_slot_order_across_files(spark_at_scale, tmp_path):
    sharded_df = assign_shards(
        documents(spark_at_scale, [(doc_id, "x") for doc_id in range(101)]), 2
    )
    assert Counter(
        rows_of(write_shards(sharded_df, str(tmp_path)).select("shard"))
    ) == {(0,): 51, (1,): 50}
    files = sorted(Path(tmp_path, "shards/shard=0").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(51))


def test_heavily_duplicated_row_does_not_skew_sort(spark, spark_at_scale):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(500)] + [
        (250, "the same again")
    ] * 2000
    sharded_df = assign_shards(documents(spark_at_scale, rows), 7)
    rows_per_file = [
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in sharded_df.inputFiles()
    ]
    assert max(rows_per_file) < 0.35 * len(rows)
    assert rows_of(sharded_df) == rows_of(
        assign_shards(documents(spark, rows[::-1], partitions=2), 7)
    )
