"""Test that incremental jobs produce the same result however their input is batched or replayed."""

from pathlib import Path

import pytest

from tests.made_up import edge_case_tables
from tests.support import (
    assert_matches_sql,
    instant,
    rows_of,
    get_reference_sql,
    write_tables,
)
from vouchguard.plans.log_profile import profile_incremental_merge
from vouchguard.plans.lookup_updates import (
    audit_refresh_all,
    audit_refresh_from_lookups,
)
from vouchguard.plans.updates import (
    audit_incremental_refresh,
    referral_status_history,
    referral_upsert,
)
from vouchguard.sources.catalog import LOOKUP_UPDATES, SOURCES
from vouchguard.sources.files import FileStore
from vouchguard.sources.tables import KeyedTable

TABLES = edge_case_tables()


def write_input_with_updates(tmp_path, updates):
    return write_tables(tmp_path / "input", TABLES | {"referral_updates": updates})


def test_upsert_result_is_independent_of_batching(spark, awkward_dir, tmp_path):
    updates = TABLES["referral_updates"]
    for batch in (updates[200:], updates[:250], updates[200:]):
        merged_df = referral_upsert(
            spark, write_input_with_updates(tmp_path, batch), str(tmp_path), batches=1
        )
    assert_matches_sql(merged_df, get_reference_sql(referral_upsert), awkward_dir)
    assert (
        KeyedTable(spark, f"{tmp_path}/referrals", ["referral_id"]).batch(3).isEmpty()
    )


def test_interrupted_upsert_leaves_table_unchanged(
    spark, awkward_dir, tmp_path, monkeypatch
):
    initial_rows = rows_of(
        referral_upsert(
            spark,
            write_input_with_updates(tmp_path, TABLES["referral_updates"][:50]),
            str(tmp_path),
        )
    )

    def interrupt_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "write", interrupt_write)
        referral_upsert(spark, awkward_dir, str(tmp_path))
    assert (
        rows_of(KeyedTable(spark, f"{tmp_path}/referrals", ["referral_id"]).read())
        == initial_rows
    )
    assert_matches_sql(
        referral_upsert(spark, awkward_dir, str(tmp_path)),
        get_reference_sql(referral_upsert),
        awkward_dir,
    )


def test_refresh_writes_only_changed_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        report_df = audit_incremental_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        report_df, get_reference_sql(audit_incremental_refresh), awkward_dir
    )
    report_table = KeyedTable(spark, f"{tmp_path}/current_report", ["referral_id"])
    assert report_table.next_number() == 2
    assert (
        report_table.batch(1).count()
        == referral_upsert(spark, awkward_dir).filter("action != 'kept'").count()
    )


def test_refresh_keeps_surrogate_keys_stable_and_contiguous(
    spark, awkward_dir, tmp_path
):
    def refresh_and_get_keys(input_dir):
        report_df = audit_incremental_refresh(spark, input_dir, str(tmp_path))
        return rows_of(report_df.select("referral_details_id", "referral_id"))

    initial_keys = refresh_and_get_keys(
        write_input_with_updates(tmp_path, TABLES["referral_updates"][:50])
    )
    refreshed_keys = refresh_and_get_keys(awkward_dir)
    assert len(TABLES["user_referrals"]) < len(initial_keys) < len(refreshed_keys)
    assert refreshed_keys[: len(initial_keys)] == initial_keys
    assert [details_id for details_id, _ in refreshed_keys] == list(
        range(1, len(refreshed_keys) + 1)
    )


def test_status_history_rerun_does_not_duplicate_periods(spark, awkward_dir, tmp_path):
    for _ in range(2):
        history_df = referral_status_history(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        history_df, get_reference_sql(referral_status_history), awkward_dir
    )


def profile_log(spark, tmp_path, rows):
    input_dir = write_tables(tmp_path / "input", {"user_referral_logs": rows})
    return profile_incremental_merge(spark, input_dir, str(tmp_path))


def test_incremental_log_profile_does_not_require_earlier_months(
    spark, awkward_dir, tmp_path
):
    def ingest_range(start, end):
        log = TABLES["user_referral_logs"]
        rows = [
            row
            for row in log
            if not row["created_at"]
            or instant(start) <= row["created_at"] < instant(end)
        ]
        return profile_log(spark, tmp_path, rows)

    ingest_range("2025-01-01", "2025-02-01")
    ingest_range("2025-01-01", "2025-03-10")
    for start in ("2025-03-01", "2025-03-01", "2025-01-01"):
        assert_matches_sql(
            ingest_range(start, "2026-01-01"),
            get_reference_sql(profile_incremental_merge),
            awkward_dir,
        )
    assert len(list(Path(tmp_path, "reward_log_profile/state").glob("batch-*"))) == 3
    with pytest.raises(ValueError, match="lacks rows .* in 2025-03$"):
        ingest_range("2025-03-10", "2026-01-01")


def test_log_profile_counts_late_arriving_rows_after_future_dated_row(spark, tmp_path):
    log = [
        {"id": -1, "created_at": instant("2099-01-01"), "user_referral_id": "r1"},
        *TABLES["user_referral_logs"],
    ]
    for row_count in (1, 200, 900, len(log)):
        profile_df = profile_log(spark, tmp_path, log[:row_count])
        assert_matches_sql(
            profile_df, get_reference_sql(profile_incremental_merge), tmp_path / "input"
        )


def test_lookup_refresh_handles_out_of_order_updates_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def refresh(batch_slice):
        updates = {name: TABLES[name][batch_slice] for name in LOOKUP_UPDATES.values()}
        input_dir = write_tables(tmp_path / "input", TABLES | updates)
        return audit_refresh_from_lookups(spark, input_dir, str(tmp_path), refreshes=1)

    refresh(slice(0, None, 3))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("vouchguard.plans.lookup_updates.numbered_rows", None)
        refresh(slice(1, None, 3))
    assert_matches_sql(
        refresh(slice(2, None, 3)),
        get_reference_sql(audit_refresh_from_lookups),
        awkward_dir,
    )
    refresh(slice(None))
    report_table = KeyedTable(
        spark, f"{tmp_path}/refreshed_report/report", ["referral_id"]
    )
    assert report_table.batch(report_table.next_number() - 1).isEmpty()


def test_lookup_refresh_recomputes_only_affected_referrals(spark, tmp_path):
    ids = ["denied", "gains record", "granted", "loses record", "paid", "untouched"]
    tables = dict.fromkeys(SOURCES, []) | {
        "user_referrals": [
            dict.fromkeys(["referral_id", "referrer_id", "transaction_id"], key)
            for key in ids
        ],
        "user_logs": [
            {"id": n, "user_id": "loses record", "homeclub": club}
            for n, club in enumerate(["Bay", "West"])
        ],
        "member_updates": [
            {"update_id": 1, "id": 0, "user_id": "gains record", "homeclub": "North"}
        ],
        "payment_updates": [
            {"update_id": n, "transaction_id": "paid", "transaction_type": f"v{n}"}
            for n in (2, 1)
        ],
        "reward_log_updates": [
            {
                "update_id": n,
                "id": n,
                "user_referral_id": key,
                "is_reward_granted": flag,
            }
            for n, (key, flag) in enumerate([("granted", "TRUE"), ("denied", "FALSE")])
        ],
    }
    report_df = audit_refresh_from_lookups(
        spark, write_tables(tmp_path / "input", tables), str(tmp_path), refreshes=1
    )
    columns = [
        "referral_details_id",
        "referral_id",
        "referrer_homeclub",
        "transaction_type",
    ]
    assert report_df.count() == 6
    report_table = KeyedTable(
        spark, f"{tmp_path}/refreshed_report/report", ["referral_id"]
    )
    assert rows_of(report_table.batch(1).select(columns)) == [
        (2, "gains record", "North", "No Transaction"),
        (3, "granted", "Unknown", "No Transaction"),
        (4, "loses record", "West", "No Transaction"),
        (5, "paid", "Unknown", "V2"),
    ]


def test_refresh_all_applies_referral_and_lookup_updates_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def interrupt_report_commit(table, number, rows):
        if "fraud_reason" in rows.columns:
            raise InterruptedError
        return original_commit(table, number, rows)

    # Apply referral updates first, so later lookup updates must match on the new join keys.
    referrals_only_dir = write_tables(
        tmp_path / "input", TABLES | dict.fromkeys(LOOKUP_UPDATES.values(), [])
    )
    report_df = audit_refresh_all(spark, referrals_only_dir, str(tmp_path))
    original_commit = KeyedTable.commit
    assert_matches_sql(
        report_df, get_reference_sql(audit_incremental_refresh), awkward_dir
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "commit", interrupt_report_commit)
        audit_refresh_all(spark, awkward_dir, str(tmp_path))
    report_df = audit_refresh_all(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(report_df, get_reference_sql(audit_refresh_all), awkward_dir)
    report_table = KeyedTable(spark, f"{tmp_path}/live_report/report", ["referral_id"])
    assert 0 < report_table.batch(2).count() < report_df.count()
    assert report_table.batch(3).isEmpty()
