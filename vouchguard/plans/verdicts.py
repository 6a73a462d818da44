"""Reward rules, referral verdicts, and diagnostic views that explain the verdicts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import to_local_ntz, to_utc_ntz
from vouchguard.operators.rules import Rule, RuleSet
from vouchguard.plans.enrichment import RULE_SOURCES, load_enriched
from vouchguard.registry import job

# Reward eligibility conditions, evaluated on capitalised text and UTC timestamps. The statuses are
# Indonesian: Berhasil (successful), Menunggu (pending) and Tidak Berhasil (failed).
_EARNING_CONDITIONS = {
    "reward": "num_reward_days > 0",
    "status": "referral_status = 'Berhasil'",
    "transaction_id": "transaction_id IS NOT NULL",
    "paid": "transaction_status = 'Paid'",
    "new": "transaction_type = 'New'",
    "after_referral": "transaction_at > referral_at",
    "same_month": "trunc(transaction_date, 'month') = trunc(referral_date, 'month')",
    "membership": "membership_expired_date >= transaction_date",
    "not_deleted": "NOT is_deleted",
    "granted": "is_reward_granted",
}

EARNED_REWARD = Rule("valid_1", needs=tuple(_EARNING_CONDITIONS))

# The referral programme's rules. Reasons keep their established wording and order of precedence.
REWARD_RULES = RuleSet(
    conditions={
        **_EARNING_CONDITIONS,
        "waiting_or_failed": "referral_status IN ('Menunggu', 'Tidak Berhasil')",
        "before_referral": "transaction_at < referral_at",
    },
    valid=(
        EARNED_REWARD,
        Rule("valid_2", needs=("waiting_or_failed",), excludes=("reward",)),
    ),
    invalid=(
        Rule(
            "invalid_5",
            needs=("before_referral",),
            reason="Transaction occurred before the referral was created",
        ),
        Rule(
            "invalid_2",
            needs=("reward",),
            excludes=("transaction_id",),
            reason="Reward value assigned but referral has no transaction ID",
        ),
        Rule(
            "invalid_1",
            needs=("reward",),
            excludes=("status",),
            reason="Reward value assigned but referral status is not Berhasil",
        ),
        Rule(
            "invalid_4",
            needs=("status",),
            excludes=("reward",),
            reason="Referral status is Berhasil but reward value is null/zero",
        ),
        Rule(
            "invalid_3",
            needs=("paid", "after_referral"),
            excludes=("reward",),
            reason="No reward assigned but a paid transaction exists after referral",
        ),
    ),
    fallback_reason="Does not satisfy any known valid pattern",
)


def get_rule_condition(name: str) -> Column:
    """Return a reward rule condition by name, so that other jobs share its definition."""
    return F.expr(REWARD_RULES.conditions[name])


def is_successful() -> Column:
    """Return a predicate matching enriched referrals with a successful status."""
    return get_rule_condition("status")


def is_invalid() -> Column:
    """Return a predicate matching evaluated referrals that failed the audit."""
    return ~F.col("is_business_logic_valid")


def reward_days_if(condition: Column) -> Column:
    """Return a referral's reward days if the condition is true, otherwise 0."""
    return F.when(condition, F.col("num_reward_days")).otherwise(0)


def with_rule_dates(enriched: DataFrame, timezone: Column | None = None) -> DataFrame:
    """Add the referral and transaction dates used by the rules, in UTC unless a time zone is given."""

    def to_rule_date(timestamp_col: str) -> Column:
        return (
            to_utc_ntz(timestamp_col)
            if timezone is None
            else to_local_ntz(timestamp_col, timezone)
        ).cast("date")

    return enriched.withColumns(
        {
            "referral_date": to_rule_date("referral_at"),
            "transaction_date": to_rule_date("transaction_at"),
        }
    )


def with_verdicts(enriched: DataFrame, rules: RuleSet = REWARD_RULES) -> DataFrame:
    """Add the verdict and its reason to enriched referrals."""
    verdict_columns = {
        "is_business_logic_valid": rules.is_valid(),
        "fraud_reason": rules.reason(),
    }
    return with_rule_dates(enriched).withColumns(verdict_columns)


def load_with_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load referrals from an input directory, enrich them with the rule inputs and add verdicts."""
    return with_verdicts(load_enriched(spark, input_dir, RULE_SOURCES))


@job
def referral_rule_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag which of the two valid and five invalid rules each referral matches."""
    return load_with_verdicts(spark, input_dir).select(
        "referral_id", *REWARD_RULES.flags()
    )


@job
def referral_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each referral's verdict and, if it is invalid, the highest-precedence reason."""
    return load_with_verdicts(spark, input_dir).select(
        "referral_id", "is_business_logic_valid", "fraud_reason"
    )


@job
def rule_overlap_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rule co-occurrences to reveal violations masked by higher-precedence rules."""
    return REWARD_RULES.overlap(load_with_verdicts(spark, input_dir))


@job
def residual_failure_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the unmet reward eligibility conditions of referrals that match no rule."""
    unmatched = load_with_verdicts(spark, input_dir).filter(
        F.col("fraud_reason") == REWARD_RULES.fallback_reason
    )
    return REWARD_RULES.unmet_needs(unmatched, EARNED_REWARD, "referral_id")


@job
def local_calendar_verdict_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return referrals whose verdict would change if the month and expiry checks used the club's time zone."""
    utc_verdicts = load_with_verdicts(spark, input_dir).withColumnRenamed(
        "is_business_logic_valid", "valid_utc"
    )
    comparison = with_rule_dates(utc_verdicts, F.col("referrer_zone")).withColumn(
        "valid_local", REWARD_RULES.is_valid()
    )
    return comparison.select(
        "referral_id", "referrer_zone", "valid_utc", "valid_local"
    ).filter("valid_utc != valid_local")
