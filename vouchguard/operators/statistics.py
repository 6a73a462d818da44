"""Percentiles, sampling and heavy hitters for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchguard.operators.joins import lookup_join, union_all
from vouchguard.operators.scans import group_sum, running_sum, scan
from vouchguard.operators.skew import reusable


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles for each group, using linear interpolation.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. This function
    ranks the distinct values with a scan and keeps only those at the required ranks.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    frequency = F.col("_copies")
    ranked = scan(
        reusable(counts),
        by,
        [value_col],
        _through=running_sum(frequency),
        value_count=group_sum(frequency),
    )

    def percentile_expr(fraction: float) -> Column:
        position = (F.col("value_count") - 1) * fraction
        lower, upper = (
            F.min(F.when(F.col("_through") > fn(position), F.col(value_col)))
            for fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy(*by, "value_count").agg(
        *(percentile_expr(p).alias(name) for name, p in fractions.items())
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, row_id: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(size / one_in)`` rows per non-null stratum, adding ``stratum_size`` and ``weight``.

    Each row id is hashed with the seed, and the rows with the lowest hashes are selected. Hashes are
    counted per range bucket, so only the selected buckets are shuffled and each is ranked independently.
    Both the number of buckets and their size grow with the square root of the row count.
    """
    hashed = reusable(df).withColumn("_ticket", F.xxhash64(F.lit(seed), row_id))
    bucket_bits = hashed.count().bit_length() // 2 + 1
    bucketed = hashed.withColumn("_lot", F.shiftright("_ticket", 64 - bucket_bits))
    stratum_window = Window.partitionBy(stratum_col)
    selected_buckets = (
        bucketed.groupBy(stratum_col, "_lot")
        .agg(F.count("*").alias("_size"))
        .withColumn("stratum_size", F.sum("_size").over(stratum_window))
        .withColumn(
            "_before",
            F.sum("_size").over(stratum_window.orderBy("_lot")) - F.col("_size"),
        )
        .withColumn("_quota", F.expr(f"(stratum_size + {one_in - 1}) DIV {one_in}"))
        .filter("_before < _quota")
    )
    bucket_window = Window.partitionBy(stratum_col, "_lot").orderBy("_ticket", row_id)
    return (
        lookup_join(
            bucketed,
            selected_buckets,
            [stratum_col, "_lot"],
            spread_by=row_id,
            how="inner",
        )
        .withColumn("_rank", F.col("_before") + F.row_number().over(bucket_window))
        .filter("_rank <= _quota")
        .select(*df.columns, "stratum_size", F.expr("stratum_size / _quota AS weight"))
    )


def find_heavy_hitters(
    columns: Mapping[str, DataFrame], min_support: float
) -> DataFrame:
    """Find the values that make up at least ``min_support`` of the non-null rows of each single-column DataFrame.

    The first pass finds candidates using ``2 / min_support`` counters per column, with no false negatives.
    The second counts only those candidates. Neither pass shuffles the raw values, and the counts are exact.
    """
    value_dfs, candidate_dfs = [], []
    for name, column_df in columns.items():
        non_null_df = column_df.toDF("key_value").dropna()
        label = F.lit(name).alias("key_column")
        frequent_items = non_null_df.freqItems(["key_value"], min_support / 2).toDF(
            "values"
        )
        value_dfs.append(non_null_df.select(label, "key_value"))
        candidate_dfs.append(
            frequent_items.select(label, F.explode("values").alias("key_value"))
        )
    candidate_lookup = F.broadcast(
        union_all(candidate_dfs).withColumn("candidate", F.col("key_value"))
    )
    return (
        union_all(value_dfs)
        .join(candidate_lookup, ["key_column", "key_value"], "left")
        .groupBy("key_column", F.col("candidate").alias("key_value"))
        .agg(F.count("*").alias("count_estimate"))
        .withColumn(
            "filled_rows",
            F.sum("count_estimate").over(Window.partitionBy("key_column")),
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("count_estimate") / F.col("filled_rows") >= min_support)
        )
        .select("key_column", "key_value", "filled_rows", "count_estimate")
    )
