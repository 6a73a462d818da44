"""Test that lookup joins return the same rows with every strategy and avoid skew from hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AT_SCALE,
    largest_partition_share,
    physical_plan,
    rows_of,
    session_with,
)
from vouchguard.operators.dedupe import (
    aggregate_event_log,
    keep_first,
    keep_last,
    keep_top_n,
)
from vouchguard.operators.joins import (
    Lookup,
    DuplicateKeyError,
    check_join_cardinality,
    enrich,
    lookup_join,
    require_unique_keys,
)
from vouchguard.operators.skew import (
    find_hot_keys,
    find_hot_keys_per_key_set,
    with_tie_breaker,
)


def skewed_rows(spark, size=30_000):
    """Return rows where 40% of keys are 0, 40% are null, and half of the rest have no match in `even_keys`."""
    return spark.range(size).selectExpr(
        "id", "CASE WHEN id % 5 < 2 THEN 0 WHEN id % 5 = 2 THEN id END AS key"
    )


def even_keys(spark, size=30_000):
    return spark.range(0, size, 2).selectExpr("id AS key", "-id AS payload")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "50k", "-1"])
def test_every_join_strategy_matches_builtin_join(spark, how, broadcast_limit):
    session = session_with(
        spark, AT_SCALE | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    df = skewed_rows(session, 1000)
    lookup_df = even_keys(session)
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by="id", how=how)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(spark_at_scale):
    df = skewed_rows(spark_at_scale)
    lookup_df = even_keys(spark_at_scale)
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.4
    assert (
        largest_partition_share(lookup_join(df, lookup_df, ["key"], spread_by="id"))
        < 0.3
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_null_keys_are_distributed_and_never_match(spark_at_scale, how):
    # Half of the placeholder values for null keys collide with a lookup key.
    df = spark_at_scale.range(9000).selectExpr(
        "id", "if(id % 3 = 0, string(id), NULL) AS key"
    )
    lookup_df = (
        even_keys(spark_at_scale)
        .groupBy(F.col("key").cast("string"))
        .agg(F.max("payload"))
    )
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by="id", how=how)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.3
    assert physical_plan(joined_df.select("*")).count("Exchange") == 2


def test_salt_bucket_count_is_proportional_to_hot_key_frequency(spark_at_scale):
    df = spark_at_scale.range(8000).selectExpr(
        "CASE WHEN id < 4000 THEN 0 WHEN id < 5000 THEN 1 ELSE id END AS key"
    )
    assert sorted(find_hot_keys(df, ["key"]).slices.values()) == [20, 80]


def test_hot_keys_are_detected_independently_per_key_set(spark_at_scale):
    df = spark_at_scale.range(8000).selectExpr(
        "id", "greatest(id, 3999) AS wide", "greatest(id, 999) AS narrow"
    )
    results = find_hot_keys_per_key_set(
        df, [["wide"], ["id"], ["narrow"], ["wide", "narrow"]]
    )
    assert [hot_keys and list(hot_keys.slices.values()) for hot_keys in results] == [
        [80],
        None,
        [20],
        [20],
    ]


def test_enrich_samples_facts_once_regardless_of_lookup_count(spark_at_scale):
    sc = spark_at_scale.sparkContext
    key_columns = ["a", "b", "c"]
    facts_df = skewed_rows(spark_at_scale).selectExpr(
        "id", *(f"key AS {name}" for name in key_columns)
    )
    lookups = [
        Lookup(even_keys(spark_at_scale).toDF(name, f"payload_{name}"), name)
        for name in key_columns
    ]
    job_counts = []
    for lookup_count in (1, 3):
        sc.setLocalProperty("spark.jobGroup.id", f"{lookup_count} lookups")
        enriched_df = enrich(facts_df, lookups[:lookup_count], fact_key="id")
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{lookup_count} lookups"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == job_counts[1] > 0
    assert largest_partition_share(enriched_df) < 0.3


def test_tie_breaker_splits_equal_keys_across_range_partitions(spark_at_scale):
    df = skewed_rows(spark_at_scale).select("key")
    partitioned_df = with_tie_breaker(df, ["key"], "tie").repartitionByRange(
        "key", "tie"
    )
    assert rows_of(partitioned_df.select("key")) == rows_of(df)
    assert largest_partition_share(partitioned_df) < 0.3


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            skewed_rows(spark),
            spark.range(5).selectExpr("int(id) AS key"),
            ["key"],
            spread_by="id",
        )


def test_lookup_is_broadcast_only_within_threshold(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"})
    df = skewed_rows(session)
    assert "Broadcast" in physical_plan(
        lookup_join(df, even_keys(session, 100), ["key"], spread_by="id")
    )
    assert "Broadcast" not in physical_plan(
        lookup_join(df, even_keys(session), ["key"], spread_by="id")
    )


def test_uniform_distribution_has_no_hot_keys(spark_at_scale):
    assert (
        find_hot_keys(
            spark_at_scale.range(30_000).selectExpr("id % 100 AS key"), ["key"]
        )
        is None
    )


def test_enrich_preserves_fact_rows_and_fills_nulls_with_defaults(either_spark):
    facts_df = either_spark.createDataFrame(
        [(1, "a"), (2, "dangling"), (3, None), (4, "b")], "id int, key string"
    )
    names_df = either_spark.createDataFrame(
        [("a", "Ana"), ("b", None), (None, "Nobody")], "key string, name string"
    )
    enriched_df = enrich(
        facts_df, [Lookup(names_df, "key", {"name": "?"})], fact_key="id"
    )
    assert rows_of(enriched_df.select("id", "name")) == [
        (1, "Ana"),
        (2, "?"),
        (3, "?"),
        (4, "?"),
    ]


def test_duplicate_key_error_reports_table_and_key(spark):
    require_unique_keys({"sound": spark.range(5)})
    with pytest.raises(DuplicateKeyError, match="^doubled repeats the key '3'$"):
        require_unique_keys(
            {
                "sound": spark.range(5),
                "doubled": spark.range(5).union(spark.range(3, 4)),
            }
        )


def test_join_cardinality_is_computed_without_running_the_join(spark):
    facts_df = spark.range(200_000).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE 0 END"
    )
    lookup_df = spark.range(100_000).select(F.lit(0))
    assert rows_of(check_join_cardinality({"hot": (facts_df, lookup_df)})) == [
        ("hot", 1, 199_998, 1, 1, 199_998 * 100_000 + 2)
    ]


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    rows = [
        (3, "a", "late"),
        (1, "a", None),
        (2, None, "first"),
        (4, None, "second"),
        (5, "A", "only"),
    ]
    df = spark.createDataFrame(rows, "id int, key string, note string")
    assert rows_of(keep_first(df, ["key"], "id")) == [
        (1, "a", None),
        (2, None, "first"),
        (5, "A", "only"),
    ]
    assert rows_of(keep_last(df, ["key"], ["id"])) == [
        (3, "a", "late"),
        (4, None, "second"),
        (5, "A", "only"),
    ]


def test_keep_top_n_applies_group_limit_before_shuffle(spark):
    top_df = keep_top_n(skewed_rows(spark), ["key"], [F.desc("id")], 2, "place")
    assert "WindowGroupLimit" in physical_plan(top_df).split("Exchange")[-1]
    assert rows_of(top_df.filter("key = 0")) == [(29_995, 0, 2), (29_996, 0, 1)]


def test_aggregate_event_log_computes_each_max_independently(spark):
    rows = [
        ("a", True, 1, "z"),
        ("a", True, 2, "b"),
        ("a", False, 3, "zz"),
        ("b", False, 1, "x"),
        ("c", None, 1, "x"),
    ]
    log_df = spark.createDataFrame(
        rows, "key string, flag boolean, at int, note string"
    )
    aggregated_df = aggregate_event_log(
        log_df, "key", "flag", {"set_at": "at", "set_note": "note"}, {"last_at": "at"}
    )
    assert rows_of(aggregated_df) == [
        ("a", True, 2, "z", 3),
        ("b", False, None, None, 1),
        ("c", None, None, None, 1),
    ]
