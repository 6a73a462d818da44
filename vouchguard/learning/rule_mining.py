"""Mine short, interpretable rules to catch fraudulent referrals that pass the audit."""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.learning.evidence import HELD_OUT_FROM, load_evidence
from vouchguard.registry import job
from vouchguard.sources.tables import create_literal_df
from vouchguard.workspace import store

# Spark SQL predicates on a referral's evidence columns. Rules are conjunctions of these.
SIGNALS = (
    "is_own_phone",
    "referrals_in_hour >= 3",
    "referrer_busiest_hour >= 3",
    "referrer_busiest_hour >= 5",
    "referrer_burst_share >= 0.3",
    "referrer_referrals >= 5",
    "referrer_referrals < 50",
    "phone_referrers >= 2",
    "phone_referrals >= 3",
    "phone_referrals < 50",
    "payment_claimants >= 2",
    "payment_delay_seconds < 0",
    "local_hour < 5",
    "num_reward_days > 0",
    "is_reward_granted",
    "NOT is_member",
)

_MAX_SIGNALS_PER_RULE = 3
_Z_95 = 1.96

# Per-rule count columns and their filter conditions.
_COUNT_CONDITIONS = {
    "referrals": "true",
    "train_reviews": "split = 'train'",
    "train_frauds": "split = 'train' AND is_fraud",
    "test_reviews": "split = 'test'",
    "test_frauds": "split = 'test' AND is_fraud",
}


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the 95% Wilson score interval, which penalises rules with low support."""
    margin = _Z_95 * F.sqrt(successes * (1 - successes / trials) + _Z_95**2 / 4)
    return (successes + _Z_95**2 / 2 - margin) / (trials + _Z_95**2)


def _candidate_rules(signals: Sequence[str]) -> dict[int, str]:
    """Return the SQL expression for each candidate conjunction, keyed by its signal bitmask."""
    return {
        sum(1 << bit for bit in bits): " AND ".join(signals[bit] for bit in bits)
        for size in range(1, _MAX_SIGNALS_PER_RULE + 1)
        for bits in combinations(range(len(signals)), size)
    }


def _best_rule(
    patterns_df: DataFrame, candidates: Collection[int], min_precision: float
) -> int | None:
    """Return the candidate meeting ``min_precision`` with the highest precision-weighted fraud count, or None."""
    best_row = (
        patterns_df.withColumn(
            "rule",
            F.explode(F.expr(f"array({', '.join(f'{rule}L' for rule in candidates)})")),
        )
        .filter("pattern & rule = rule")
        .groupBy("rule")
        .agg(
            F.sum("train_frauds").alias("frauds"),
            F.sum("train_reviews").alias("reviews"),
        )
        .withColumn("precision", _wilson_lower_bound(F.col("frauds"), F.col("reviews")))
        .filter(F.col("precision") >= min_precision)
        .orderBy(
            (F.col("frauds") * F.col("precision")).desc(), F.bit_count("rule"), "rule"
        )
        .first()
    )
    return best_row.rule if best_row else None


def mine_rules(
    cases_df: DataFrame, signals: Sequence[str], min_precision: float
) -> DataFrame:
    """Mine an ordered list of signal conjunctions that predict ``is_fraud``, using sequential covering.

    Cases are pre-aggregated by signal pattern, so the search cost doesn't grow with the row count. Each
    step selects the rule covering the most remaining fraud in the 'train' ``split``, among those whose
    precision lower bound is at least ``min_precision``. A rule's counts exclude cases matched by earlier rules.
    """
    pattern_sql = " + ".join(
        f"if({signal}, {1 << bit}L, 0L)" for bit, signal in enumerate(signals)
    )
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    )
    patterns_df = store(
        cases_df.groupBy(F.expr(pattern_sql).alias("pattern")).agg(*count_exprs)
    )

    candidates = _candidate_rules(signals)
    selected_rules: dict[int, int] = {}
    uncovered_df = patterns_df.filter("train_reviews > 0")
    while rule := _best_rule(uncovered_df, candidates, min_precision):
        selected_rules[len(selected_rules) + 1] = rule
        uncovered_df = uncovered_df.filter(f"pattern & {rule} != {rule}")

    matches = (
        F.expr(f"if(pattern & {rule} = {rule}, {rule_no}, NULL)")
        for rule_no, rule in selected_rules.items()
    )
    first_match = F.coalesce(*matches, F.lit(0)).alias("rule_no")
    rule_counts_df = patterns_df.groupBy(first_match).agg(
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
    )
    rule_rows = (
        (rule_no, candidates[rule]) for rule_no, rule in selected_rules.items()
    )
    rules_df = create_literal_df(
        cases_df.sparkSession, rule_rows, "rule_no int, rule string"
    )
    precisions = (
        f"try_divide({split}_frauds, {split}_reviews) AS {split}_precision"
        for split in ("train", "test")
    )
    return rules_df.join(rule_counts_df, "rule_no").selectExpr("*", *precisions)


@job
def suggest_audit_rules(
    spark: SparkSession,
    input_dir: str,
    held_out_from: date = HELD_OUT_FROM,
    min_precision: float = 0.3,
) -> DataFrame:
    """Suggest rules to detect fraud among valid referrals, each with its match count and held-out precision."""
    valid_df = load_evidence(spark, input_dir, held_out_from).filter(
        "is_business_logic_valid"
    )
    return mine_rules(valid_df, SIGNALS, min_precision)
