"""Approximate aggregations for very large sources. Each job shuffles bounded-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchguard.functions.times import SECOND, micros_between, utc_month
from vouchguard.operators.profiling import estimate_profile
from vouchguard.operators.statistics import find_heavy_hitters
from vouchguard.plans.enrichment import load_enriched
from vouchguard.registry import job
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.loading import load_tables, read_tables
from vouchguard.sources.tables import write_table
from vouchguard.workspace import resolve_output_path

JOIN_COLUMNS = (
    ("user_referral_logs", "user_referral_id"),
    ("user_referrals", "referrer_id"),
    ("user_referrals", "referee_phone"),
    ("user_referrals", "transaction_id"),
    ("user_logs", "user_id"),
)
DELAY_PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REACH_SKETCH_BITS = 14


@job
def approx_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every source column with exact row and null counts and an approximate distinct count (about 1% error)."""
    return estimate_profile(read_tables(spark, input_dir, SOURCES))


@job
def approx_hot_keys(
    spark: SparkSession, input_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys in the join columns, such as stuck referrals and placeholder phone numbers."""
    tables = load_tables(spark, input_dir, {table for table, _ in JOIN_COLUMNS})
    return find_heavy_hitters(
        {
            f"{table}.{column}": tables[table].select(column)
            for table, column in JOIN_COLUMNS
        },
        min_share,
    )


@job
def approx_payment_delay_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of the referral-to-payment delay for each source category."""
    quantiles = F.percentile_approx(
        "delay", [percent / 100 for percent in DELAY_PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        load_enriched(spark, input_dir, ["lead_log", "paid_transactions"])
        .select(
            "referral_source_category",
            micros_between("referral_at", "transaction_at").alias("delay"),
        )
        .filter("delay IS NOT NULL")
        .groupBy("referral_source_category")
        .agg(F.count("*").alias("referrals"), quantiles.alias("delay"))
        .withColumn("pct", F.lit(list(DELAY_PERCENTILES)))
        .select(
            "referral_source_category",
            "referrals",
            F.inline(F.arrays_zip("pct", "delay")),
        )
        .select(
            "referral_source_category",
            "pct",
            "referrals",
            (F.col("delay") / SECOND).alias("delay_seconds"),
        )
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into monthly, rolling three-month and cumulative reach estimates per club."""
    month_index = F.year("referral_month") * 12 + F.month("referral_month")
    club_window = Window.partitionBy("club").orderBy(month_index)

    def estimate_reach(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("phones").over(club_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        "club",
        "referral_month",
        "referrals",
        F.hll_sketch_estimate("phones").alias("month_reach"),
        estimate_reach(-2).alias("quarter_reach"),
        estimate_reach(Window.unboundedPreceding).alias("total_reach"),
    )


@job
def approx_referee_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct phone numbers referred by each club's members per month, rolling quarter and to date.

    One HyperLogLog sketch per club and UTC month is stored in ``<output_dir>/reach_sketches``.
    """
    sketches = (
        load_enriched(spark, input_dir, ["user_logs"])
        .dropna(subset=["referee_phone", "referral_at"])
        .groupBy(
            F.col("referrer_homeclub").alias("club"),
            utc_month("referral_at").alias("referral_month"),
        )
        .agg(
            F.count("*").alias("referrals"),
            F.hll_sketch_agg("referee_phone", _REACH_SKETCH_BITS).alias("phones"),
        )
    )
    return merge_reach_sketches(
        write_table(sketches, resolve_output_path(spark, output_dir, "reach_sketches"))
    )
