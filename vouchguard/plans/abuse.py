"""Detect abuse patterns that span multiple referrals and that per-referral rules cannot catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import DAY, HOUR, seconds_between
from vouchguard.operators.joins import lookup_join
from vouchguard.operators.scans import first_row, previous_row, running_count, scan
from vouchguard.operators.skew import reusable
from vouchguard.operators.temporal import count_following_events, with_trailing_counts
from vouchguard.plans.enrichment import (
    RULE_SOURCES,
    enrich_referrals,
    load_enriched,
    prepare_lookups,
)
from vouchguard.plans.verdicts import with_verdicts, get_rule_condition
from vouchguard.registry import job
from vouchguard.sources.loading import load_table, load_tables
from vouchguard.workspace import store

# Sorts referrals by timestamp (nulls last), then by id.
CHRONOLOGICAL_SORT_KEY = (
    "struct(referral_at IS NULL AS is_undated, referral_at, referral_id)"
)


@job
def reused_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find transactions claimed by multiple referrals, with the reward days claimed beyond the first referral."""
    claims = (
        load_enriched(spark, input_dir, ["referral_rewards"])
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("referrals"),
            F.count_distinct("referrer_id").alias("referrers"),
            F.expr(f"min({CHRONOLOGICAL_SORT_KEY}).referral_id AS first_referral_id"),
            F.expr(
                f"sum(num_reward_days) - min_by(num_reward_days, {CHRONOLOGICAL_SORT_KEY}) AS extra_reward_days"
            ),
        )
    )
    paid_ids = (
        load_table(spark, input_dir, "paid_transactions")
        .select("transaction_id")
        .distinct()
    )
    reused = claims.filter("referrals > 1").join(
        paid_ids.withColumn("is_known", F.lit(True)), "transaction_id", "left"
    )
    return reused.fillna(False, ["is_known"])


@job
def repeat_referees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find referrals of an already referred phone number, with its first and previous referral."""
    referrals = load_table(spark, input_dir, "user_referrals").dropna(
        subset=["referee_phone", "referral_at"]
    )
    ranked = scan(
        referrals.select("referral_id", "referee_phone", "referral_at", "referrer_id"),
        ["referee_phone"],
        ["referral_at", "referral_id"],
        repeat_no=running_count(),
        first=first_row("referral_id"),
        previous=previous_row("referral_id", "referral_at", "referrer_id"),
    )
    return ranked.filter("repeat_no > 1").select(
        "referral_id",
        "referee_phone",
        "repeat_no",
        F.col("first.referral_id").alias("first_referral_id"),
        F.col("previous.referral_id").alias("previous_referral_id"),
        seconds_between("previous.referral_at", "referral_at").alias("gap_seconds"),
        F.expr("(previous.referrer_id = referrer_id) IS TRUE AS same_referrer"),
    )


@job
def duplicate_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find forms resubmitted under a different id, which the audit would evaluate and reward separately.

    Referrals are duplicates if they share a referee phone, timestamp and referrer (null-safe). The one
    with the lowest id is the original, and the result has one row for each of the others.
    """
    submissions = (
        load_enriched(spark, input_dir, ["referral_rewards"])
        .dropna(subset=["referee_phone", "referral_at"])
        .select(
            "referral_id",
            "num_reward_days",
            F.struct("referee_phone", "referral_at", "referrer_id").alias("form"),
        )
    )
    form_stats = submissions.groupBy("form").agg(
        F.min("referral_id").alias("original_referral_id"),
        F.count("*").alias("submissions"),
        F.count_if(get_rule_condition("reward")).alias("rewarded_submissions"),
    )
    return (
        lookup_join(
            submissions,
            reusable(form_stats.filter("submissions > 1")),
            ["form"],
            spread_by="referral_id",
            how="inner",
        )
        .filter("referral_id != original_referral_id")
        .select(
            "referral_id",
            "original_referral_id",
            "num_reward_days",
            "submissions",
            "rewarded_submissions",
        )
    )


@job
def self_referrals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find referrals whose referee phone appears in any of the referrer's records, with their audit verdict."""
    tables = load_tables(spark, input_dir, ["user_referrals", *RULE_SOURCES])
    referrer_phones = (
        tables["user_logs"]
        .groupBy(
            F.col("user_id").alias("referrer_id"),
            F.col("phone_number").alias("referee_phone"),
        )
        .agg(F.min("id").alias("matching_record_id"))
    )
    join_keys = ["referrer_id", "referee_phone"]
    matched = lookup_join(
        tables["user_referrals"],
        referrer_phones,
        join_keys,
        spread_by="referral_id",
        how="inner",
    )
    return with_verdicts(
        enrich_referrals(store(matched), prepare_lookups(tables))
    ).selectExpr(
        "referral_id",
        "referrer_id",
        "matching_record_id = referrer_record_id AS in_first_record",
        "num_reward_days",
        "is_reward_granted",
        "is_business_logic_valid",
    )


@job
def referral_velocity(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each referral, count the referrer's referrals in the trailing hour, day and 30 days."""
    referrals = load_table(spark, input_dir, "user_referrals").select(
        "referral_id", "referrer_id", "referral_at"
    )
    spans = {"in_hour": HOUR, "in_day": DAY, "in_30_days": 30 * DAY}
    return with_trailing_counts(
        referrals.dropna(), ["referrer_id"], "referral_at", spans, row_id="referral_id"
    )


@job
def missing_transaction_candidates(
    spark: SparkSession, input_dir: str, within_hours: int = 24
) -> DataFrame:
    """Match each referral without a transaction id to the next unclaimed payment at the referrer's club."""
    tables = prepare_lookups(
        load_tables(
            spark, input_dir, ["user_referrals", "user_logs", "paid_transactions"]
        )
    )
    referrals = tables["user_referrals"]
    referrer_clubs = tables["user_logs"].selectExpr(
        "user_id AS referrer_id", "homeclub"
    )
    unlinked = referrals.filter("transaction_id IS NULL")
    unlinked_with_club = lookup_join(
        unlinked, referrer_clubs, ["referrer_id"], spread_by="referral_id", how="inner"
    )
    claimed_ids = referrals.select("transaction_id").distinct()
    unclaimed_payments = tables["paid_transactions"].join(
        claimed_ids, "transaction_id", "left_anti"
    )
    candidates = count_following_events(
        unlinked_with_club.select("referral_id", "homeclub", "referral_at").dropna(),
        unclaimed_payments.selectExpr(
            "transaction_location AS homeclub", "transaction_at", "transaction_id"
        ).dropna(),
        by=["homeclub"],
        probe_at="referral_at",
        event_at="transaction_at",
        span=within_hours * HOUR,
    )
    return candidates.selectExpr(
        "referral_id",
        "homeclub",
        "transaction_id",
        "transaction_at",
        "event_count AS candidate_count",
    )
