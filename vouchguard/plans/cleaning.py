"""Cleaning stage: deduplicate each lookup source to one row per key, so joins never duplicate referrals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.nulls import is_null_marker
from vouchguard.functions.parsing import first_number, parse_flag, equals_ignore_case
from vouchguard.operators.cleaning import normalize_nulls
from vouchguard.operators.dedupe import aggregate_event_log, keep_first
from vouchguard.operators.joins import require_unique_keys, union_all
from vouchguard.registry import job
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.loading import Tables, load_table, read_tables
from vouchguard.sources.tables import write_table
from vouchguard.workspace import resolve_output_path, run_concurrently

# Join key of each cleaned lookup table.
LOOKUP_KEYS = {
    "user_logs": "user_id",
    "lead_log": "lead_id",
    "paid_transactions": "transaction_id",
    "user_referral_logs": "user_referral_id",
    "referral_rewards": "id",
    "user_referral_statuses": "id",
}


def is_grant() -> Column:
    """Check whether a reward log entry is a grant: its flag is TRUE, ignoring case. '1' and 'yes' do not count."""
    return equals_ignore_case("is_reward_granted", "TRUE")


def is_denial() -> Column:
    """Check whether a reward log entry is a denial: its flag is FALSE, ignoring case."""
    return equals_ignore_case("is_reward_granted", "FALSE")


def first_member_records(user_logs: DataFrame) -> DataFrame:
    """Return the record with the lowest id for each member, with ``is_deleted`` parsed as a boolean."""
    return keep_first(
        user_logs.withColumn("is_deleted", parse_flag("is_deleted")), ["user_id"], "id"
    )


def first_lead_records(lead_log: DataFrame) -> DataFrame:
    """Return the record with the lowest id for each lead, which is not necessarily the earliest."""
    return keep_first(lead_log, ["lead_id"], "id")


def unique_payments(paid_transactions: DataFrame) -> DataFrame:
    """Deduplicate payments by ``transaction_id``."""
    return paid_transactions.dropDuplicates(["transaction_id"])


def grant_states(
    entries: DataFrame, overall: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate the reward log per referral: whether it was ever granted, the latest grant time and the payment."""
    return aggregate_event_log(
        entries.withColumn("is_reward_granted", is_grant()),
        key="user_referral_id",
        flag="is_reward_granted",
        when_set={
            "reward_granted_at": "created_at",
            "source_transaction_id": "source_transaction_id",
        },
        overall=overall,
    )


def collapse_whole_log(entries: DataFrame) -> DataFrame:
    """Compute :func:`grant_states` for a stored log. A string ``max`` needs a sort, so it runs only on grants."""
    # Wrap the join key in a struct to make the join null-safe for entries without a referral id.
    keyed = entries.withColumn("user_referral_id", F.struct("user_referral_id"))
    payments = grant_states(keyed.filter(is_grant())).select(
        "user_referral_id", "source_transaction_id"
    )
    states = (
        grant_states(keyed)
        .drop("source_transaction_id")
        .join(payments, "user_referral_id", "left")
    )
    return states.withColumn(
        "user_referral_id", F.col("user_referral_id.user_referral_id")
    )


def rewards_with_days(referral_rewards: DataFrame) -> DataFrame:
    """Add ``num_reward_days``, parsed from ``reward_value``, or null if it contains no number."""
    return referral_rewards.withColumn("num_reward_days", first_number("reward_value"))


_CLEANERS = {
    "user_logs": first_member_records,
    "lead_log": first_lead_records,
    "paid_transactions": unique_payments,
    "user_referral_logs": collapse_whole_log,
    "referral_rewards": rewards_with_days,
}


def clean_tables(tables: Tables) -> Tables:
    """Apply each loaded table's cleaning function. Tables without one are returned unchanged."""
    return {
        name: _CLEANERS[name](df) if name in _CLEANERS else df
        for name, df in tables.items()
    }


def write_cleaned_tables(spark: SparkSession, tables: Tables, base_path: str) -> Tables:
    """Clean the tables, write each to ``<base_path>/<name>.parquet`` and return the written tables."""
    writes = [
        partial(write_table, df, f"{base_path}/{name}.parquet")
        for name, df in clean_tables(tables).items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


@job
def normalize_null_markers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the referrals with null marker strings replaced by nulls."""
    return load_table(spark, input_dir, "user_referrals")


@job
def dedupe_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the first record of each member, so member lookups have a unique join key."""
    return first_member_records(load_table(spark, input_dir, "user_logs"))


@job
def dedupe_leads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the first record of each sales lead, so lead lookups have a unique join key."""
    return first_lead_records(load_table(spark, input_dir, "lead_log"))


@job
def collapse_reward_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the reward log to one row per referral: whether it was ever granted, when, and for which payment."""
    return collapse_whole_log(load_table(spark, input_dir, "user_referral_logs"))


@job
def clean_source_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the seven sources, validate key uniqueness, and return row and replaced null marker counts.

    Overwrites existing tables in ``<output_dir>/cleaned``.
    """
    raw_tables = read_tables(spark, input_dir, SOURCES)
    base_path = resolve_output_path(spark, output_dir, "cleaned")
    cleaned = write_cleaned_tables(
        spark, {name: normalize_nulls(df) for name, df in raw_tables.items()}, base_path
    )
    require_unique_keys(
        {name: cleaned[name].select(key) for name, key in LOOKUP_KEYS.items()}
    )

    metric_dfs = []
    for name, df in raw_tables.items():
        label = F.lit(name).alias("table_name")
        string_cols = [
            column for column, type_name in df.dtypes if type_name == "string"
        ]
        marker_count = sum(
            F.when(is_null_marker(column), 1).otherwise(0) for column in string_cols
        )
        metric_dfs.append(
            df.select(
                label, F.lit(False).alias("is_stored"), marker_count.alias("markers")
            )
        )
        metric_dfs.append(cleaned[name].select(label, F.lit(True).alias("is_stored")))
    metric_dfs.append(
        spark.range(1).select(F.explode(F.lit(list(SOURCES))).alias("table_name"))
    )
    return (
        union_all(metric_dfs)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(NOT is_stored) AS rows_in"),
            F.expr("count_if(is_stored) AS rows_out"),
            F.expr("coalesce(sum(markers), 0) AS markers_replaced"),
        )
    )
