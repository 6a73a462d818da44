"""Data quality checks for source issues that the audit would silently ignore."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.parsing import parse_id
from vouchguard.functions.times import known_zone
from vouchguard.operators.dependencies import (
    conflicting_values,
    find_functional_dependencies,
    find_inclusion_dependencies,
)
from vouchguard.operators.joins import check_join_cardinality, lookup_join, union_all
from vouchguard.operators.skew import reusable
from vouchguard.plans.cleaning import LOOKUP_KEYS
from vouchguard.plans.enrichment import (
    LEAD_SOURCE,
    SOURCE_CATEGORIES,
    enrich_referrals,
    prepare_lookups,
)
from vouchguard.registry import job
from vouchguard.sources.catalog import key_column
from vouchguard.sources.loading import load_table, load_tables
from vouchguard.sources.tables import write_table
from vouchguard.workspace import generate_unique_path, run_concurrently

# The (club, time zone) columns of each source table that references clubs.
_CLUB_COLUMNS = {
    "user_logs": ("homeclub", "timezone_homeclub"),
    "lead_log": ("preferred_location", "timezone_location"),
    "paid_transactions": ("transaction_location", "timezone_transaction"),
}


@job
def referral_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate referrals and return one row per problem that the audit would mask with a default value.

    Referrals that pass are written to ``<output_dir>/sound_referrals``, the rest to ``<output_dir>/doubtful_referrals``.
    """
    output_dir = output_dir or generate_unique_path(spark)
    tables = load_tables(
        spark,
        input_dir,
        ["user_referrals", "referral_rewards", "user_referral_statuses"],
    )
    enriched = enrich_referrals(
        tables["user_referrals"].withColumn("loaded", F.struct("*")),
        prepare_lookups(tables),
    )
    source = F.col("loaded.referral_source")
    checks = {
        "missing_time": F.isnull("referral_at") | F.isnull("updated_at"),
        "updated_before_referral": F.col("updated_at") < F.col("referral_at"),
        "unknown_source": source.isNull()
        | ~source.isin(*SOURCE_CATEGORIES, LEAD_SOURCE),
        "unknown_status": ~F.col("is_status_known"),
        "unknown_reward": F.isnotnull("referral_reward_id") & F.isnull("reward_id"),
        "empty_reward": F.isnotnull("reward_id") & (F.col("num_reward_days") == 0),
    }
    problems = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in checks.items()))
    )
    validated = enriched.select("loaded.*", problems.alias("problems"))
    passes_checks = F.size("problems") == 0
    _, flagged_referrals = run_concurrently(
        spark,
        [
            partial(
                write_table,
                validated.filter(passes_checks).drop("problems"),
                f"{output_dir}/sound_referrals",
            ),
            partial(
                write_table,
                validated.filter(~passes_checks),
                f"{output_dir}/doubtful_referrals",
            ),
        ],
    )
    return flagged_referrals.select(
        "referral_id", F.explode("problems").alias("problem")
    )


@job
def lookup_join_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the audit's six joins for null keys, orphaned keys and fan-out from duplicate keys in the raw lookups."""
    tables = load_tables(spark, input_dir, ["user_referrals", *LOOKUP_KEYS])
    referral_keys = {
        "user_logs": "referrer_id",
        "lead_log": "referee_id",
        "paid_transactions": "transaction_id",
        "user_referral_logs": "referral_id",
        "user_referral_statuses": "user_referral_status_id",
        # Keep an unparseable id as is, so it counts as orphaned rather than null.
        "referral_rewards": F.coalesce(
            parse_id("referral_reward_id").cast("string"), "referral_reward_id"
        ),
    }
    return check_join_cardinality(
        {
            name: (
                tables["user_referrals"].select(key),
                tables[name].select(LOOKUP_KEYS[name]),
            )
            for name, key in referral_keys.items()
        }
    )


@job
def member_record_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find columns with conflicting values per member, where deduplicating to the first record may hide a change."""
    records = load_table(spark, input_dir, "user_logs").filter("user_id IS NOT NULL")
    return conflicting_values(
        records, "user_id", "id", records.drop("id", "user_id").columns
    )


@job
def time_zone_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each club's recorded time zones, whether each is valid, and the club's most frequent valid zone."""
    tables = load_tables(spark, input_dir, _CLUB_COLUMNS)
    pairs = union_all(
        tables[name].select(*pair).toDF("club", "zone_name")
        for name, pair in _CLUB_COLUMNS.items()
    )
    zones = reusable(
        pairs.filter("club IS NOT NULL")
        .groupBy("club", "zone_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("is_known", known_zone("zone_name").isNotNull())
    )
    most_frequent = F.min_by(
        "zone_name", F.struct(-F.col("row_count"), "zone_name")
    ).alias("usual_zone")
    return lookup_join(
        zones,
        zones.filter("is_known").groupBy("club").agg(most_frequent),
        ["club"],
        spread_by="zone_name",
    )


@job
def column_dependencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find functional dependencies in the large lookup tables to show what deduplicating by key would lose."""
    tables = load_tables(
        spark, input_dir, ["user_logs", "lead_log", "paid_transactions"]
    )
    return union_all(
        find_functional_dependencies(df, key_column(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


@job
def foreign_key_discovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure value containment between pairs of string columns to identify candidate foreign keys."""
    table_names = [
        "user_referrals",
        "user_logs",
        "lead_log",
        "paid_transactions",
        "user_referral_logs",
    ]
    return find_inclusion_dependencies(load_tables(spark, input_dir, table_names))
