"""Reconcile the reward log with referrals to find missing, duplicate, stuck or delayed grants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import DAY, MINUTE, micros_between, seconds_between
from vouchguard.operators.joins import lookup_join
from vouchguard.operators.scans import running_max, scan_in_ranges, apply_within_groups
from vouchguard.operators.skew import reusable
from vouchguard.operators.statistics import exact_percentiles
from vouchguard.operators.temporal import sessionize
from vouchguard.plans.cleaning import grant_states, is_denial, is_grant
from vouchguard.plans.enrichment import load_enriched
from vouchguard.plans.verdicts import is_successful, get_rule_condition
from vouchguard.registry import job
from vouchguard.sources.loading import load_table


def _load_reward_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the reward log entries with a non-null referral ID, including duplicates."""
    return load_table(spark, input_dir, "user_referral_logs").filter(
        "user_referral_id IS NOT NULL"
    )


@job
def successful_without_grant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find successful referrals with no reward grant, which indicates that the two systems are out of sync."""
    log_stats = (
        _load_reward_log(spark, input_dir)
        .groupBy(F.col("user_referral_id").alias("referral_id"))
        .agg(
            F.bool_or(is_grant()).alias("has_grant"),
            F.count_distinct("id").alias("log_entries"),
            F.max("created_at").alias("last_logged_at"),
        )
    )
    return (
        load_enriched(spark, input_dir, ["referral_rewards", "user_referral_statuses"])
        .filter(is_successful())
        .join(log_stats, "referral_id", "left")
        .filter("has_grant IS NOT TRUE")
        .fillna(0, ["log_entries"])
        .select(
            "referral_id",
            "referrer_id",
            "num_reward_days",
            "log_entries",
            "last_logged_at",
        )
    )


@job
def reward_ledger_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile expected referral rewards with logged grants, in both directions."""
    expected_rewards = load_enriched(spark, input_dir, ["referral_rewards"])
    states = grant_states(_load_reward_log(spark, input_dir).filter(is_grant()))
    finding = (
        F.when(F.isnull("num_reward_days"), "unknown_referral")
        .when(F.isnull("is_reward_granted"), "not_granted")
        .when(~get_rule_condition("reward"), "not_rewarded")
        .when(
            F.isnull("transaction_id") | F.isnull("source_transaction_id"),
            "transaction_missing",
        )
        .when(
            F.col("transaction_id") != F.col("source_transaction_id"),
            "transaction_differs",
        )
        .otherwise("agrees")
    )
    return (
        expected_rewards.join(
            states.withColumnRenamed("user_referral_id", "referral_id"),
            "referral_id",
            "full",
        )
        .filter(get_rule_condition("reward") | get_rule_condition("granted"))
        .withColumn("finding", finding)
        .select(
            "referral_id",
            "finding",
            "num_reward_days",
            "transaction_id",
            *states.columns[2:]
        )
    )


@job
def repeated_grants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rewards granted more than once or denied after a grant, which the aggregated grant state hides."""
    entries = _load_reward_log(spark, input_dir)
    key = ["user_referral_id"]
    grant_stats = reusable(
        entries.filter(is_grant())
        .groupBy(*key)
        .agg(
            F.count_distinct("id").alias("grant_count"),
            F.count_distinct("source_transaction_id").alias("transaction_count"),
            F.min("created_at").alias("first_granted_at"),
            F.max("created_at").alias("last_granted_at"),
        )
    )
    first_grants = grant_stats.select(*key, "first_granted_at")
    denials = entries.filter(is_denial()).select(*key, "id", "created_at")
    later_denial_counts = (
        lookup_join(
            denials.distinct(),
            first_grants,
            key,
            spread_by="id",
            how="inner",
            key_source=denials,
        )
        .filter("created_at > first_granted_at")
        .groupBy(*key)
        .agg(F.count("*").alias("later_denials"))
    )
    findings = grant_stats.join(later_denial_counts, key, "left").fillna(
        0, ["later_denials"]
    )
    return findings.filter("grant_count > 1 OR later_denials > 0")


@job
def reward_log_bursts(
    spark: SparkSession, input_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each referral's log entries to find retry storms and check whether they led to a grant."""
    entries = _load_reward_log(spark, input_dir).filter("created_at IS NOT NULL")
    entries = entries.select(
        "id", "user_referral_id", "created_at", is_grant().alias("is_grant")
    )
    key = ["user_referral_id"]
    gap = gap_minutes * MINUTE
    count_conditions = {"entries": F.lit(True), "grants": F.col("is_grant")}
    return apply_within_groups(
        entries,
        key,
        lambda df, _: sessionize(
            df.distinct(), key, "created_at", gap, count_conditions
        ),
    )


@job
def grant_delay_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact per-club percentiles of the delay between a referral and its latest grant."""
    delays = load_enriched(
        spark, input_dir, ["user_logs", "user_referral_logs"]
    ).select(
        F.col("referrer_homeclub").alias("club"),
        seconds_between("referral_at", "reward_granted_at").alias("delay"),
    )
    percentiles = {
        "p50_seconds": 0.5,
        "p90_seconds": 0.9,
        "p99_seconds": 0.99,
        "max_seconds": 1.0,
    }
    return exact_percentiles(delays, ["club"], "delay", percentiles).withColumnRenamed(
        "value_count", "referrals"
    )


@job
def reward_log_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how late log entries arrive, to determine how long to wait before finalizing a period's totals.

    IDs increase in arrival order, so an entry's lateness is how far its timestamp lags the running maximum.
    Returns one row per lateness value in days, rounded up; 0 means on time.
    """
    entries = (
        load_table(spark, input_dir, "user_referral_logs")
        .select("id", "created_at")
        .dropna()
        .distinct()
    )
    # The running maximum spans the entire log, so all rows share a single hot key.
    keyed_entries = entries.withColumn("log", F.lit(0))
    with_running_max = scan_in_ranges(
        keyed_entries, ["log"], ["id"], newest=running_max(F.col("created_at"))
    )
    late_days = F.ceil(micros_between("created_at", "newest") / DAY)
    return with_running_max.groupBy(late_days.alias("late_days")).agg(
        F.count("*").alias("entries"),
        F.max(seconds_between("created_at", "newest")).alias("max_late_seconds"),
    )
