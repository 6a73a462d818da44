"""Tests for the reward rules. Each synthetic case overrides one aspect of a valid referral."""

from datetime import date, datetime

import pytest

from tests.support import instant, collect_records, rows_of, write_tables
from vouchguard.operators.rules import Rule, RuleSet
from vouchguard.plans.report import build_report, referral_audit_report
from vouchguard.plans.verdicts import (
    local_calendar_verdict_shift,
    residual_failure_causes,
)
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.loading import load_tables

BEFORE = "Transaction occurred before the referral was created"
NO_ID = "Reward value assigned but referral has no transaction ID"
WRONG_STATUS = "Reward value assigned but referral status is not Berhasil"
NO_REWARD = "Referral status is Berhasil but reward value is null/zero"
PAID_WITHOUT_REWARD = "No reward assigned but a paid transaction exists after referral"
NO_PATTERN = "Does not satisfy any known valid pattern"

SUCCESSFUL, WAITING, FAILED, UNLISTED = 1, 2, 3, 4

VALID_REFERRAL = {
    "referral_at": instant("2025-03-10T10:00"),
    "referral_reward_id": "1",
    "user_referral_status_id": SUCCESSFUL,
    "transaction_status": "PAID",
    "transaction_type": "NEW",
    "transaction_at": instant("2025-03-10T10:30"),
    "timezone_transaction": "Asia/Jakarta",
    "timezone_homeclub": "Asia/Makassar",
    "membership_expired_date": date(2099, 1, 1),
    "is_deleted": "false",
    "is_reward_granted": "TRUE",
}
EARLY = {"transaction_at": instant("2025-03-10T09:59:59.999")}
UNREWARDED = {"referral_reward_id": "null"}

CASES = {
    "sound": ({}, None),
    "lower case payment": (
        {"transaction_status": "paid", "transaction_type": "new"},
        None,
    ),
    "last day of membership": ({"membership_expired_date": date(2025, 3, 10)}, None),
    "next month only locally": ({"transaction_at": instant("2025-03-31T20:00")}, None),
    "waiting": (UNREWARDED | {"user_referral_status_id": WAITING}, None),
    "failed and paid early": (
        UNREWARDED | EARLY | {"user_referral_status_id": FAILED},
        None,
    ),
    "paid early": (EARLY, BEFORE),
    "paid early and waiting": (EARLY | {"user_referral_status_id": WAITING}, BEFORE),
    "no id and waiting": (
        {"claimed": "NULL", "user_referral_status_id": WAITING},
        NO_ID,
    ),
    "rewarded while waiting": ({"user_referral_status_id": WAITING}, WRONG_STATUS),
    "rewarded without status": ({"user_referral_status_id": None}, WRONG_STATUS),
    "unrewarded": (UNREWARDED, NO_REWARD),
    "reward without digits": ({"referral_reward_id": "2"}, NO_REWARD),
    "paid with unlisted status": (
        UNREWARDED | {"user_referral_status_id": UNLISTED},
        PAID_WITHOUT_REWARD,
    ),
    "dangling payment": ({"claimed": "nowhere"}, NO_PATTERN),
    "padded payment status": ({"transaction_status": "PAID "}, NO_PATTERN),
    "renewal": ({"transaction_type": "RENEWAL"}, NO_PATTERN),
    "same instant": ({"transaction_at": VALID_REFERRAL["referral_at"]}, NO_PATTERN),
    "same month next year": (
        {"transaction_at": instant("2026-03-10T10:30")},
        NO_PATTERN,
    ),
    "expired": ({"membership_expired_date": date(2025, 3, 9)}, NO_PATTERN),
    "deleted": ({"is_deleted": "Y"}, NO_PATTERN),
    "perhaps deleted": ({"is_deleted": "unsure"}, NO_PATTERN),
    "flag that is no grant": ({"is_reward_granted": "1"}, NO_PATTERN),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    rows = []
    for row_id, (name, (overrides, _)) in enumerate(CASES.items()):
        id_columns = [
            "referral_id",
            "user_referral_id",
            "referrer_id",
            "user_id",
            "transaction_id",
            "claimed",
        ]
        ids = dict.fromkeys(id_columns, name)
        rows.append({"id": row_id, **ids, **VALID_REFERRAL, **overrides})
    statuses = {SUCCESSFUL: "BERHASIL", WAITING: "Menunggu", FAILED: "tidak berhasil"}
    tables = dict.fromkeys(
        ["user_logs", "paid_transactions", "user_referral_logs"], rows
    ) | {
        "user_referrals": [row | {"transaction_id": row["claimed"]} for row in rows],
        "lead_log": [],
        "referral_rewards": [
            {"id": 1, "reward_value": "14 days"},
            {"id": 2, "reward_value": "free towel"},
        ],
        "user_referral_statuses": [
            {"id": status_id, "description": text}
            for status_id, text in statuses.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("cases"), tables)


@pytest.fixture(scope="module")
def report(spark, cases_dir):
    return {
        row["referral_id"]: row
        for row in collect_records(referral_audit_report(spark, cases_dir))
    }


@pytest.mark.parametrize("case", CASES)
def test_verdict_and_reason(report, case):
    reason = CASES[case][1]
    assert (report[case]["is_business_logic_valid"], report[case]["fraud_reason"]) == (
        reason is None,
        reason,
    )


def test_rules_compare_instants_even_when_local_times_are_reversed(report):
    assert report["sound"]["referral_at"] == datetime(2025, 3, 10, 18, 0)
    assert report["sound"]["transaction_at"] == datetime(2025, 3, 10, 17, 30)


def test_unmatched_transaction_keeps_id_and_gets_default_values(report):
    columns = [
        "transaction_id",
        "transaction_status",
        "transaction_location",
        "transaction_at",
    ]
    assert [report["dangling payment"][name] for name in columns] == [
        "nowhere",
        "No Transaction",
        "Unknown",
        None,
    ]


def test_residual_failure_causes_lists_unmet_conditions(spark, cases_dir):
    causes = residual_failure_causes(spark, cases_dir).filter(
        "referral_id LIKE '%deleted'"
    )
    assert rows_of(causes) == [
        ("deleted", "not_deleted", False),
        ("perhaps deleted", "not_deleted", True),
    ]


def test_local_calendar_changes_verdict_at_month_boundary(spark, cases_dir):
    changed_verdicts = rows_of(local_calendar_verdict_shift(spark, cases_dir))
    assert changed_verdicts == [
        ("next month only locally", "Asia/Makassar", True, False)
    ]


def test_report_accepts_custom_rule_set(spark, cases_dir):
    rules = RuleSet(
        conditions={"gone": "is_deleted"},
        valid=(Rule("stayed", needs=(), excludes=("gone",)),),
        invalid=(Rule("left", needs=("gone",), reason="The referrer's gone"),),
        fallback_reason="Can't tell",
    )
    rejected = build_report(load_tables(spark, cases_dir, SOURCES), rules).rows.filter(
        "NOT is_business_logic_valid"
    )
    reasons = rows_of(rejected.select("referral_id", "fraud_reason"))
    assert reasons == [
        ("deleted", "The referrer's gone"),
        ("perhaps deleted", "Can't tell"),
    ]


def test_rule_set_rejects_unknown_conditions():
    with pytest.raises(ValueError, match="misspelt"):
        RuleSet({"known": "true"}, (Rule("rule", needs=("misspelt",)),), (), "none")
