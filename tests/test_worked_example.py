"""Test jobs against a small synthetic referral dataset with manually calculated expected rows.

The dataset covers ties, nulls, null markers, duplicates, orphaned foreign keys and boundary timestamps.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import csv_rows, in_order, instant, rows_of, write_tables
from tests.test_rules import (
    BEFORE,
    NO_ID,
    NO_PATTERN,
    NO_REWARD,
    PAID_WITHOUT_REWARD,
    WRONG_STATUS,
)
from vouchguard.plans.rule_sheet import CONDITION_DESCRIPTIONS, report_business_rules
from vouchguard.plans.verdicts import REWARD_RULES
from vouchguard.registry import all_jobs


def at(text):
    return instant(f"2025-{text}")


def clock(text):
    return datetime.fromisoformat(f"2025-{text}")


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


MARCH, APRIL, JUNE = (date(2025, month, 1) for month in (3, 4, 6))
FAR_FUTURE = date(2099, 1, 1)

REFERRALS = {
    row["referral_id"]: row | {"updated_at": row["referral_at"]}
    for row in records(
        "referral_id referral_at referrer_id referee_phone referral_reward_id user_referral_status_id "
        "transaction_id referral_source referee_id referee_name",
        ("r1", at("03-01T10:00"), "ann", "pB", "1", 1, "t1", "Lead", "L1", "a" * 32),
        (
            "r2",
            at("03-01T10:00"),
            "ann",
            "pB",
            " 01 ",
            1,
            "t1",
            "User Sign Up",
            "L2",
            "é🏋",
        ),
        ("r3", at("03-01T11:00"), "ann", "pA2", "null", 2, None, "kiosk"),
        ("r4", at("03-31T20:00"), "bob", "pA", "1", 2, "gone", "Lead", "L9"),
        ("r5", at("04-10T10:00"), "dee", "pC", "2", 1, "t2", "Draft Transaction"),
        ("r6", None, None, "pB", "1"),
        ("r7", at("06-01T00:00"), "eve", None, "promo", 9, "t3"),
        ("r8", at("04-10T10:00"), "bob", "pC", None, 2, None, "Lead"),
    )
}
CHANGES = records(
    "update_id referral_id updated_at user_referral_status_id referral_reward_id",
    (1, "r2", at("03-05T10:00"), 2, None),
    (2, "r3", at("03-01T11:00"), 1),
    (3, "r4", at("04-01T20:00"), 1),
    (4, "r1", at("02-01T00:00"), 2),
    (5, "new", at("05-01T00:00"), 2),
)
TABLES = {
    "user_referrals": REFERRALS.values(),
    "referral_updates": [
        REFERRALS.get(change["referral_id"], {}) | change for change in CHANGES * 2
    ],
    "user_logs": records(
        "id user_id name phone_number homeclub timezone_homeclub membership_expired_date is_deleted",
        (2, "ann", "  ", "pA2", "North", "Asia/Tokyo", FAR_FUTURE, "FALSE"),
        (1, "ann", " NaN ", "pA", "North", "Asia/Tokyo", FAR_FUTURE, "false"),
        (3, "bob", "\tnull", "pB", "North", "Asia/Nowhere", FAR_FUTURE, " no "),
        (4, "cy", "nULL", "pC", None, None, FAR_FUTURE, "unsure"),
        (5, "dee", "N/A", "pD", "South", "UTC", FAR_FUTURE, "Y"),
    ),
    "lead_log": records(
        "id lead_id current_status source_category created_at",
        (1, "L1", "Enquired", "Online", at("03-02")),
        (2, "L1", "Toured", "Offline", at("03-01")),
        (3, "L1", "null"),
        (4, "L1", "Toured"),
        (5, "L2", "Enquired", "Online"),
        (6, "L2", "Signed"),
    ),
    "paid_transactions": records(
        "transaction_id transaction_at transaction_location timezone_transaction transaction_status transaction_type",
        *[("t1", at("03-01T11:00"), "North", "Asia/Tokyo", "PAID", "NEW")] * 2,
        ("t2", at("04-09T10:00"), "South", None, "PAID", "NEW"),
        ("t3", at("06-01T01:00"), None, "UTC", "paid", "RENEWAL"),
        ("u0", at("03-01T11:00"), "North"),
        ("u1", at("03-02T11:00"), "North", "Asia/Seoul"),
        ("u2", at("03-02T11:00:00.001"), "North"),
    ),
    "user_referral_logs": records(
        "id user_referral_id created_at is_reward_granted source_transaction_id",
        *[(1, "r1", at("03-02T10:00"), "TRUE", "t1")] * 2,
        (2, "r1", at("03-03T10:00"), "true"),
        (3, "r1", at("03-02T10:00"), "FALSE"),
        (4, "r2", at("03-01T12:00"), "1"),
        (5, "r4", at("04-01T20:00"), "TRUE", "t9"),
        *[(6, "r4", at("04-02T20:00"), "FALSE")] * 2,
        (7, "r5", None, "TRUE"),
        (8, "ghost", at("04-02T20:00"), "TRUE"),
        (9,),
    ),
    "referral_rewards": records("id reward_value", (1, "7 days"), (2, "free towel")),
    "user_referral_statuses": records(
        "id description", (1, "Berhasil"), (2, "Menunggu")
    ),
    "referral_reviews": records(
        "referral_id is_fraud", ("r1", False), ("r2", True), ("r3", True), ("r4", None)
    ),
    "export_lines": records(
        "line_id source_table file_name line_text",
        (1, "user_referrals", "a", ""),
        (2, "user_referrals", "a", "referral_at,referral_id,note"),
        (3, "user_referrals", "a", '2025-03-01T10:00:00.25Z,"x, ""y""",'),
        (4, "user_referrals", "a", "2025-02-30T10:00:00Z, z ,"),
        (5, "user_referrals", "a", "null"),
        (6, "user_referral_statuses", "a", "id,description,created_at"),
        (7, "user_referral_statuses", "b", "z,id,a,z"),
        (8, "user_referral_statuses", "b", "1"),
        (9, "user_referral_statuses", "c", None),
    ),
}

RULE_NAMES = [rule.name for rule in REWARD_RULES.rules]
RULES_HELD = (
    f"concat_ws(' ', {', '.join(f'if({name}, {name!r}, NULL)' for name in RULE_NAMES)})"
)


def case(*rows, where="true", shown="*"):
    """Build a test case from a job's expected rows, a filter and the expressions to select."""
    return where, shown.split("; "), in_order(rows)


CASES = {
    "referral_rule_flags": case(
        *[
            ("r1", "valid_1"),
            ("r2", ""),
            ("r3", "valid_2"),
            ("r4", "invalid_1"),
            ("r5", "invalid_4 invalid_5"),
        ],
        *[("r6", "invalid_1 invalid_2"), ("r7", "invalid_3"), ("r8", "valid_2")],
        shown=f"referral_id; {RULES_HELD}",
    ),
    "rule_overlap_matrix": case(
        ("invalid_1", "invalid_2", 1, 0.5),
        ("invalid_2", "invalid_1", 1, 1.0),
        ("invalid_4", "invalid_5", 1, 1.0),
        ("invalid_5", "invalid_4", 1, 1.0),
        where="rule_a != rule_b AND both_count > 0",
    ),
    "referral_verdict_history": case(
        ("r1", 1, False, WRONG_STATUS, at("02-01T00:00"), at("03-01T10:00")),
        ("r1", 2, False, NO_PATTERN, at("03-01T10:00"), at("03-02T10:00")),
        ("r1", 3, True, None, at("03-02T10:00"), None),
        ("r3", 1, False, NO_REWARD, at("03-01T11:00"), None),
        ("r7", 1, False, NO_PATTERN, at("06-01T00:00"), at("06-01T01:00")),
        ("r7", 2, False, PAID_WITHOUT_REWARD, at("06-01T01:00"), None),
        where="referral_id IN ('r1', 'r3', 'r6', 'r7')",
    ),
    "audit_verdict_changes": case(
        ("new", "new", None, None, True, None),
        ("r2", "cleared", False, NO_PATTERN, True, None),
        ("r3", "flagged", True, None, False, NO_REWARD),
        ("r4", "reason_changed", False, WRONG_STATUS, False, NO_PATTERN),
    ),
    "audit_summary": case(
        ("Berhasil", True, None, 1, 1, 7, 7),
        ("Berhasil", False, NO_PATTERN, 1, 0, 7, 0),
        ("Berhasil", False, BEFORE, 1, 1, 0, 0),
        ("Menunggu", True, None, 2, 0, 0, 0),
        ("Menunggu", False, WRONG_STATUS, 1, 1, 7, 7),
        ("Unknown", False, NO_ID, 1, 0, 7, 0),
        ("Unknown", False, PAID_WITHOUT_REWARD, 1, 0, 0, 0),
    ),
    "verdicts_against_findings": case(
        (True, None, 3, 2, 1, 0.5),
        (False, NO_PATTERN, 1, 1, 1, 1.0),
        *(
            (False, reason, 1, 0, 0, None)
            for reason in (BEFORE, NO_ID, PAID_WITHOUT_REWARD, WRONG_STATUS)
        ),
    ),
    "normalize_null_markers": case(
        ("r3",), ("r8",), where="referral_reward_id IS NULL", shown="referral_id"
    ),
    "referral_surrogate_keys": case(
        *((f"r{number}", number) for number in range(1, 9))
    ),
    "dedupe_members": case(
        (1, "pA", False),
        (3, "pB", False),
        (4, "pC", None),
        (5, "pD", True),
        shown="id; phone_number; is_deleted",
    ),
    "dedupe_leads": case(
        (1, "L1", "Online"), (5, "L2", "Online"), shown="id; lead_id; source_category"
    ),
    "referral_reward_days": case(
        *((key, 1, 7) for key in ("r1", "r2", "r4", "r6")),
        ("r5", 2, 0),
        *((key, None, 0) for key in ("r3", "r7", "r8")),
    ),
    "referral_local_times": case(
        (
            "r1",
            "Asia/Tokyo",
            *[clock("03-01T19:00")] * 2,
            clock("03-03T19:00"),
            clock("03-01T20:00"),
        ),
        ("r4", "Asia/Jakarta", *[clock("04-01T03:00")] * 2, clock("04-02T03:00"), None),
        ("r5", "UTC", *[clock("04-10T10:00")] * 2, None, None),
        where="referral_id IN ('r1', 'r4', 'r5')",
    ),
    "collapse_reward_log": case(
        (None, None, None, None),
        ("ghost", True, at("04-02T20:00"), None),
        ("r1", True, at("03-03T10:00"), "t1"),
        ("r2", False, None, None),
        ("r4", True, at("04-01T20:00"), "t9"),
        ("r5", True, None, None),
    ),
    "repeated_grants": case(
        ("r1", 2, 1, at("03-02T10:00"), at("03-03T10:00"), 0),
        ("r4", 1, 1, at("04-01T20:00"), at("04-01T20:00"), 1),
    ),
    "reward_ledger_reconciliation": case(
        ("ghost", "unknown_referral", None, None, at("04-02T20:00"), None),
        ("r1", "agrees", 7, "t1", at("03-03T10:00"), "t1"),
        ("r2", "not_granted", 7, "t1", None, None),
        ("r4", "transaction_differs", 7, "gone", at("04-01T20:00"), "t9"),
        ("r5", "not_rewarded", 0, "t2", None, None),
        ("r6", "not_granted", 7, None, None, None),
    ),
    "successful_without_grant": case(("r2", "ann", 7, 1, at("03-01T12:00"))),
    "status_at_grant": case(
        (1, "r1", at("03-02T10:00"), at("03-01T10:00"), 1, True),
        (2, "r1", at("03-03T10:00"), at("03-01T10:00"), 1, True),
        (5, "r4", at("04-01T20:00"), at("04-01T20:00"), 1, True),
        (8, "ghost", at("04-02T20:00"), None, None, False),
    ),
    "grant_delay_percentiles": case(
        ("North", 2, 129_600.0, 164_160.0, 171_936.0, 172_800.0)
    ),
    "reward_log_lateness": case((0, 5, 0.0), (1, 1, 86_400.0), (2, 1, 165_600.0)),
    "reward_days_running_total": case(
        ("r1", "ann", at("03-03T10:00"), 7, 7, 0),
        ("r4", "bob", at("04-01T20:00"), 7, 7, 7),
    ),
    "reused_transactions": case(("t1", 2, 1, "r1", 7, True)),
    "duplicate_submissions": case(("r2", "r1", 7, 2, 2)),
    "repeat_referees": case(
        ("r2", "pB", 2, "r1", "r1", 0.0, True), ("r8", "pC", 2, "r5", "r5", 0.0, False)
    ),
    "self_referrals": case(("r3", "ann", False, 0, False, True)),
    "missing_transaction_candidates": case(("r3", "North", "u0", at("03-01T11:00"), 2)),
    "referral_velocity": case(
        *[("r1", 2, 2, 2), ("r2", 2, 2, 2), ("r3", 1, 3, 3), ("r8", 1, 1, 2)],
        *((key, 1, 1, 1) for key in ("r4", "r5", "r7")),
        shown="referral_id; in_hour; in_day; in_30_days",
    ),
    "referrer_rings": case(
        ("ann", "ann", 1, 3),
        ("bob", "bob", 2, 3),
        ("dee", "bob", 2, 3),
        ("eve", "eve", 1, 1),
    ),
    "referral_cycles": case(("ann", "ann", 2), ("bob", "ann", 2)),
    "referral_chain_depth": case(
        ("ann", "bob", None, None),
        ("bob", "ann", None, None),
        ("cy", "dee", "dee", 1),
        ("dee", None, "dee", 0),
    ),
    "suspicion_propagation": case(
        ("ann", 1 / 3, 1 / 3),
        ("bob", 0.5, 4 / 7),
        ("dee", 1.0, 6 / 7),
        ("eve", 1.0, 1.0),
    ),
    "referrer_scorecard": case(
        ("ann", "North", 3, 2, 1, 2, 7, at("03-01T10:00"), at("03-01T11:00")),
        ("bob", "North", 2, 0, 1, 2, 7, at("03-31T20:00"), at("04-10T10:00")),
        ("dee", "South", 1, 1, 1, 1, 0, at("04-10T10:00"), at("04-10T10:00")),
        ("eve", "Unknown", 1, 0, 1, 0, 0, at("06-01T00:00"), at("06-01T00:00")),
    ),
    "club_month_rollup": case(
        ("club_month", "North", "2025-03", 3, 1, 1 / 3, 7),
        ("club_month", "North", "2025-04", 2, 1, 0.5, 7),
        ("club_month", "South", "2025-04", 1, 1, 1.0, 0),
        ("club_month", "Unknown", "2025-06", 1, 1, 1.0, 0),
        ("club_month", "Unknown", "unknown", 1, 1, 1.0, 7),
        ("total", None, None, 8, 5, 0.625, 21),
        where="level IN ('club_month', 'total')",
    ),
    "referral_funnel": case(
        ("Offline", APRIL, 1, 1, 1, 1, 1, 1.0),
        ("Online", MARCH, 2, 2, 2, 2, 1, 0.5),
        ("Unknown", None, 1, 0, 0, 0, 0, 0.0),
        ("Unknown", MARCH, 2, 1, 0, 0, 0, 0.0),
        ("Unknown", APRIL, 1, 0, 0, 0, 0, 0.0),
        ("Unknown", JUNE, 1, 1, 1, 0, 0, 0.0),
    ),
    "lead_status_transitions": case(
        (False, "Enquired", "Signed", 1, 1, 1.0),
        (True, "Enquired", "Toured", 1, 1, 1.0),
        (True, "Toured", "Toured", 1, 1, 1.0),
    ),
    "profile_monthly_drift": case(
        *[
            (MARCH, "referral_reward_id", 4, 0.25, None),
            (MARCH, "referral_source", 4, 0.0, None),
        ],
        *[
            (APRIL, "referral_reward_id", 2, 0.5, 0.75),
            (APRIL, "referral_source", 2, 0.0, 0.5),
        ],
        *[
            (JUNE, "referral_reward_id", 1, 0.0, None),
            (JUNE, "referral_source", 1, 1.0, None),
        ],
        where="column_name LIKE 'referral%'",
    ),
    "column_dependencies": case(
        ("lead_log", "lead_id", "current_status", 2, 2, 3),
        ("lead_log", "preferred_location", "current_status", 0, 0, 0),
        ("user_logs", "homeclub", "timezone_homeclub", 2, 1, 1),
        ("user_logs", "user_id", "timezone_homeclub", 4, 0, 0),
        where="determinant IN ('lead_id', 'preferred_location', 'homeclub', 'user_id') "
        "AND dependent IN ('current_status', 'timezone_homeclub')",
    ),
    "null_marker_census": case(
        *[("name", "blank", 1), ("name", "marker:NaN", 1), ("name", "near_miss", 2)],
        *[
            ("referral_reward_id", "marker:null", 1),
            ("referral_reward_id", "real_null", 1),
        ],
        where="column_name IN ('name', 'referral_reward_id')",
        shown="column_name; spelling; cell_count",
    ),
    "profile_text_formats": case(
        ("user_logs", "name", "control", 1, 5, 5, 5.0),
        ("user_logs", "name", "plain", 2, 3, 4, 3.5),
        ("user_referrals", "referee_name", "hash", 1, 32, 32, 32.0),
        ("user_referrals", "referee_name", "non_ascii", 1, 2, 2, 2.0),
        ("user_referrals", "referral_reward_id", "digits", 4, 1, 1, 1.0),
        ("user_referrals", "referral_reward_id", "padded", 1, 4, 4, 4.0),
        ("user_referrals", "referral_reward_id", "plain", 1, 5, 5, 5.0),
        where="column_name IN ('name', 'referee_name', 'referral_reward_id')",
    ),
    "profile_top_values": case(
        *[(1, "pB", 3, 3 / 7), (2, "pC", 2, 2 / 7), (3, "pA", 1, 1 / 7)],
        where="column_name = 'referee_phone'",
        shown="value_rank; value; value_count; share",
    ),
    "approx_hot_keys": case(
        *(
            ("user_logs.user_id", key, 5, count)
            for key, count in {"ann": 2, "bob": 1, "cy": 1, "dee": 1}.items()
        ),
        where="key_column = 'user_logs.user_id'",
    ),
    "foreign_key_discovery": case(
        ("user_referrals.referrer_id", "user_logs.user_id", 4, 3, 0.75),
        where="from_column LIKE '%referrer_id'",
    ),
    "lookup_join_check": case(
        ("lead_log", 5, 2, 1, 2, 12),
        ("paid_transactions", 3, 4, 1, 1, 10),
        ("referral_rewards", 2, 5, 1, 0, 8),
        ("user_logs", 1, 6, 1, 1, 11),
        ("user_referral_logs", 0, 4, 4, 2, 13),
        ("user_referral_statuses", 1, 6, 1, 0, 8),
    ),
    "member_record_conflicts": case(
        ("ann", "is_deleted", 2, 2, "false", "FALSE"),
        ("ann", "phone_number", 2, 2, "pA", "pA2"),
    ),
    "time_zone_check": case(
        ("North", None, 2, False, "Asia/Tokyo"),
        ("North", "Asia/Nowhere", 1, False, "Asia/Tokyo"),
        ("North", "Asia/Seoul", 1, True, "Asia/Tokyo"),
        ("North", "Asia/Tokyo", 4, True, "Asia/Tokyo"),
        ("South", None, 1, False, "UTC"),
        ("South", "UTC", 1, True, "UTC"),
    ),
    "csv_header_check": case(
        ("user_referral_statuses", "a", "", "", True, 0),
        ("user_referral_statuses", "b", "created_at,description", "a,z", False, 1),
        ("user_referral_statuses", "c", "created_at,description,id", "", False, 0),
        where="source_table != 'user_referrals'",
    ),
    "csv_permissive_read": case(
        *[
            (3, 'x, "y"', at("03-01T10:00:00.250"), False),
            (4, " z ", None, True),
            (5, None, None, True),
        ],
        shown="line_id; referral_id; referral_at; is_malformed",
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Submit all jobs concurrently, since query planning dominates their runtime."""

    def run_job(job, where, shown, _):
        return rows_of(job(spark, folder).filter(where).selectExpr(*shown))

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, all_jobs()[name], *job_case)
            for name, job_case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-3) if isinstance(value, float) else value

    assert results[name].result() == [
        tuple(map(approx_if_float, row)) for row in CASES[name][-1]
    ]


def test_business_rules_report_is_ordered_by_precedence(
    spark, folder, empty_dir, tmp_path
):
    assert (
        rows_of(
            report_business_rules(spark, empty_dir, str(tmp_path)).select(
                "decided_referrals"
            )
        )
        == [(0,)] * 8
    )
    report_df = report_business_rules(spark, folder, str(tmp_path))
    header, *rows = csv_rows(tmp_path / "business_rules/business_rules.csv")
    assert header == report_df.columns
    assert [(*row[:4], *row[5:]) for row in rows] == [
        ("valid_1", "1", "True", "", "1", "1"),
        ("valid_2", "1", "True", "", "2", "2"),
        ("invalid_5", "2", "False", BEFORE, "1", "1"),
        ("invalid_2", "3", "False", NO_ID, "1", "1"),
        ("invalid_1", "4", "False", WRONG_STATUS, "2", "1"),
        ("invalid_4", "5", "False", NO_REWARD, "1", "0"),
        ("invalid_3", "6", "False", PAID_WITHOUT_REWARD, "1", "1"),
        ("residual", "7", "False", NO_PATTERN, "1", "1"),
    ]
    assert (
        rows[3][4]
        == "Applies if the referral has reward days; and it names no transaction."
    )
    assert CONDITION_DESCRIPTIONS.keys() == REWARD_RULES.conditions.keys()
