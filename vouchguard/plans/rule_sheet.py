"""Plain-language documentation of the reward rules for business users."""

from pyspark.sql import DataFrame, SparkSession

from vouchguard.operators.rules import FALLBACK_REASON, Rule
from vouchguard.plans.verdicts import REWARD_RULES, load_with_verdicts
from vouchguard.registry import job
from vouchguard.sources.csv_files import write_summary_csv
from vouchguard.sources.tables import create_literal_df
from vouchguard.workspace import resolve_output_path, store

SHEET_NAME = "business_rules"

# Descriptions of each reward rule condition, as (when true, when false).
CONDITION_DESCRIPTIONS = {
    "reward": ("the referral has reward days", "the referral has no reward days"),
    "status": (
        "its status is Berhasil (successful)",
        "its status is not Berhasil (successful)",
    ),
    "waiting_or_failed": (
        "its status is Menunggu (waiting) or Tidak Berhasil (failed)",
        "it has another status",
    ),
    "transaction_id": ("it names a transaction", "it names no transaction"),
    "paid": ("the transaction is paid", "the transaction is not paid"),
    "new": (
        "the transaction is of the type New",
        "the transaction is of another type than New",
    ),
    "after_referral": (
        "the transaction is later than the referral",
        "the transaction is not later than the referral",
    ),
    "before_referral": (
        "the transaction is earlier than the referral",
        "the transaction is not the earlier one",
    ),
    "same_month": (
        "both lie in the same UTC month",
        "they lie in different UTC months",
    ),
    "membership": (
        "the referrer's membership had not expired on the UTC day of the transaction",
        "it had expired",
    ),
    "not_deleted": (
        "the referrer's account is not deleted",
        "the referrer's account is deleted",
    ),
    "granted": (
        "the reward log shows the reward as granted",
        "the reward log shows no grant",
    ),
}

_SHEET_SCHEMA = "rule_name string, precedence int, is_business_logic_valid boolean, fraud_reason string, conditions string"


def _describe_rule(rule: Rule) -> str:
    clauses = [CONDITION_DESCRIPTIONS[name][0] for name in rule.needs] + [
        CONDITION_DESCRIPTIONS[name][1] for name in rule.excludes
    ]
    return f"Applies if {'; and '.join(clauses)}."


@job
def report_business_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each rule with its conditions, precedence, and current counts of matched and decided referrals.

    Writes ``<output_dir>/business_rules/business_rules.csv``. The file is generated from the rules that
    the audit applies, so the two stay in sync.
    """
    rules = REWARD_RULES
    rule_rows = [
        (rule.name, 1, True, None, _describe_rule(rule)) for rule in rules.valid
    ]
    rule_rows += [
        (rule.name, rank, False, rule.reason, _describe_rule(rule))
        for rank, rule in enumerate(rules.invalid, 2)
    ]
    rule_rows += [
        (
            FALLBACK_REASON,
            len(rules.invalid) + 2,
            False,
            rules.fallback_reason,
            "Applies if no other rule does.",
        )
    ]
    counts = rules.tally(load_with_verdicts(spark, input_dir)).toDF(
        "rule_name", "matched_referrals", "decided_referrals"
    )
    sheet = store(
        create_literal_df(spark, rule_rows, _SHEET_SCHEMA).join(counts, "rule_name")
    )
    write_summary_csv(
        sheet,
        resolve_output_path(spark, output_dir, SHEET_NAME),
        SHEET_NAME,
        ["precedence", "rule_name"],
    )
    return sheet
