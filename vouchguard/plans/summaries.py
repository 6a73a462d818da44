"""Audit results aggregated by reason, referrer, club and month for operational reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchguard.functions.times import month_label, utc_month
from vouchguard.operators.dedupe import keep_top_n
from vouchguard.operators.joins import lookup_join
from vouchguard.operators.scans import previous_row, running_sum, scan
from vouchguard.operators.skew import reusable
from vouchguard.operators.statistics import stratified_sample
from vouchguard.plans.enrichment import load_enriched, local_time, referred_lead_id
from vouchguard.plans.verdicts import (
    is_invalid,
    is_successful,
    load_with_verdicts,
    get_rule_condition,
    reward_days_if,
)
from vouchguard.registry import job
from vouchguard.sources.loading import load_table, load_tables

# Funnel stages after the initial referral, each mapped to the additional condition it requires.
_FUNNEL_STAGES = {
    "with_transaction": "transaction_id",
    "paid": "paid",
    "successful": "status",
    "granted": "granted",
}


@job
def audit_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate total and granted referrals and reward days by status, verdict and fraud reason."""
    verdicts = load_with_verdicts(spark, input_dir)
    return verdicts.groupBy(
        "referral_status", "is_business_logic_valid", "fraud_reason"
    ).agg(
        F.count("*").alias("referrals"),
        F.count_if(get_rule_condition("granted")).alias("granted_referrals"),
        F.sum("num_reward_days").alias("reward_days"),
        F.sum(reward_days_if(get_rule_condition("granted"))).alias("granted_days"),
    )


@job
def verdicts_against_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the staff-confirmed fraud rate per verdict and reason to expose false positives and false negatives.

    Undecided reviews are excluded from the rate. ``fraud_share`` is null for groups with no decided reviews.
    """
    findings = load_table(spark, input_dir, "referral_reviews").select(
        "referral_id", "is_fraud"
    )
    return (
        lookup_join(
            load_with_verdicts(spark, input_dir),
            findings,
            ["referral_id"],
            spread_by="referral_id",
        )
        .groupBy("is_business_logic_valid", "fraud_reason")
        .agg(
            F.count("*").alias("referrals"),
            F.count("is_fraud").alias("findings"),
            F.count_if("is_fraud").alias("frauds"),
        )
        .withColumn("fraud_share", F.try_divide("frauds", "findings"))
    )


@job
def referrer_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each referrer's activity, successful and invalid referrals, and granted reward days."""
    verdicts = load_with_verdicts(spark, input_dir).filter("referrer_id IS NOT NULL")
    return verdicts.groupBy("referrer_id", "referrer_homeclub").agg(
        F.count("*").alias("referrals"),
        F.count_if(is_successful()).alias("successful_referrals"),
        F.count_if(is_invalid()).alias("invalid_referrals"),
        F.count_distinct("referee_phone").alias("referee_phones"),
        F.sum(reward_days_if(get_rule_condition("granted"))).alias("granted_days"),
        F.min("referral_at").alias("first_referral_at"),
        F.max("referral_at").alias("last_referral_at"),
    )


@job
def club_month_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate invalid referrals and reward days at risk by club and local month, by club, by month and overall."""
    club_month_totals = (
        load_with_verdicts(spark, input_dir)
        .withColumns(
            {
                "club": F.col("referrer_homeclub"),
                "report_month": month_label(local_time("referral_at")),
            }
        )
        .groupBy("club", "report_month")
        .agg(
            F.count("*").alias("referrals"),
            F.count_if(is_invalid()).alias("invalid"),
            F.sum(reward_days_if(is_invalid())).alias("days"),
        )
    )
    totals = club_month_totals.cube("club", "report_month").agg(
        F.get(
            F.lit(["club_month", "club", "month", "total"]), F.grouping_id().cast("int")
        ).alias("level"),
        F.sum("referrals").alias("referrals"),
        F.sum("invalid").alias("invalid_referrals"),
        (F.sum("invalid") / F.sum("referrals")).alias("invalid_share"),
        F.sum("days").alias("days_at_risk"),
    )
    return totals.select("level", *totals.drop("level").columns)


@job
def top_suspect_referrers(
    spark: SparkSession, input_dir: str, per_club: int = 10
) -> DataFrame:
    """Return each club's top referrers to review, ranked by reward days on invalid referrals."""
    suspects = (
        load_with_verdicts(spark, input_dir)
        .filter(is_invalid() & F.isnotnull("referrer_id"))
        .groupBy(F.col("referrer_homeclub").alias("club"), "referrer_id")
        .agg(
            F.count("*").alias("invalid_referrals"),
            F.sum("num_reward_days").alias("days_at_risk"),
        )
    )
    order_by = [F.desc("days_at_risk"), F.desc("invalid_referrals"), "referrer_id"]
    ranked = keep_top_n(suspects, ["club"], order_by, per_club, "club_rank")
    return ranked.select(
        "club", "club_rank", "referrer_id", "invalid_referrals", "days_at_risk"
    )


@job
def review_sample(
    spark: SparkSession, input_dir: str, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of invalid referrals, stratified by fraud reason, for manual review."""
    invalid_referrals = (
        load_with_verdicts(spark, input_dir)
        .filter(is_invalid())
        .select("referral_id", "fraud_reason")
    )
    return stratified_sample(
        invalid_referrals, "fraud_reason", "referral_id", one_in, seed
    )


@job
def reward_days_running_total(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each referrer's granted rewards with running totals of all reward days and those on invalid referrals."""
    verdicts = load_with_verdicts(spark, input_dir)
    granted = verdicts.filter(
        get_rule_condition("reward")
        & F.isnotnull("referrer_id")
        & F.isnotnull("reward_granted_at")
    )
    columns = [
        "referral_id",
        "referrer_id",
        "reward_granted_at",
        "num_reward_days",
        "is_business_logic_valid",
    ]
    running_totals = scan(
        reusable(granted.select(columns)),
        ["referrer_id"],
        ["reward_granted_at", "referral_id"],
        total_days=running_sum(F.col("num_reward_days")),
        disputed_days=running_sum(reward_days_if(is_invalid())),
    )
    return running_totals.drop("is_business_logic_valid")


@job
def referral_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the referrals reaching each funnel stage, from referral to grant, by source category and UTC month."""
    sources = [
        "lead_log",
        "paid_transactions",
        "user_referral_statuses",
        "user_referral_logs",
    ]
    reached_stage = F.lit(True)
    stage_counts = [F.count("*").alias("referred")]
    for stage, condition in _FUNNEL_STAGES.items():
        reached_stage &= get_rule_condition(condition)
        stage_counts.append(F.count_if(reached_stage).alias(stage))
    return (
        load_enriched(spark, input_dir, sources)
        .groupBy(
            "referral_source_category", utc_month("referral_at").alias("referral_month")
        )
        .agg(*stage_counts)
        .withColumn("conversion", F.col("granted") / F.col("referred"))
    )


@job
def lead_status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count lead status transitions separately for referred and non-referred leads."""
    tables = load_tables(spark, input_dir, ["lead_log", "user_referrals"])
    records = tables["lead_log"].select("lead_id", "id", "current_status").dropna()
    transitions_per_lead = (
        scan(records, ["lead_id"], ["id"], before=previous_row("current_status"))
        .filter("before IS NOT NULL")
        .selectExpr(
            "lead_id",
            "before.current_status AS from_status",
            "current_status AS to_status",
        )
        .groupBy("lead_id", "from_status", "to_status")
        .agg(F.count("*").alias("steps"))
    )
    referred_leads = tables["user_referrals"].select(
        referred_lead_id().alias("lead_id"), F.lit(True).alias("is_referred")
    )
    from_status_window = Window.partitionBy("is_referred", "from_status")
    return (
        lookup_join(
            transitions_per_lead,
            referred_leads.distinct(),
            ["lead_id"],
            spread_by="to_status",
            key_source=records,
        )
        .fillna(False, ["is_referred"])
        .groupBy("is_referred", "from_status", "to_status")
        .agg(F.sum("steps").alias("transitions"), F.count("*").alias("leads"))
        .withColumn(
            "share",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
    )
