"""Tests for batch job outputs, reruns and handling of missing sources."""

import logging
import shutil
from collections import Counter
from pathlib import Path

import pytest

from tests.made_up import edge_case_tables
from tests.support import (
    assert_matches_sql,
    csv_rows,
    instant,
    collect_records,
    rows_of,
    get_reference_sql,
    write_tables,
)
from vouchguard.cli import build_parser, main
from vouchguard.operators.joins import DuplicateKeyError
from vouchguard.plans.cleaning import clean_source_tables
from vouchguard.plans.ingest import (
    audit_csv_export,
    csv_ingest_quarantine,
    load_source_tables,
)
from vouchguard.plans.nightly import profile_then_audit_run
from vouchguard.plans.profiles import profile_csv_export, profile_source_tables
from vouchguard.plans.quality import referral_validation
from vouchguard.plans.report import (
    referral_audit_report,
    report_csv_file,
    report_monthly_backfill,
)
from vouchguard.registry import all_jobs
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.csv_files import UnsupportedStorageError
from vouchguard.sources.files import FileStore
from vouchguard.sources.loading import MissingSourceError


def write_input_with_overrides(tmp_path, **overrides):
    """Write the edge-case tables with overrides applied. An override of None omits that table."""
    tables = {
        name: rows
        for name, rows in (edge_case_tables() | overrides).items()
        if rows is not None
    }
    return write_tables(tmp_path / "input", tables)


def data_files(directory):
    return sorted(
        str(path.relative_to(directory))
        for path in Path(directory).rglob("[!._]*")
        if path.is_file()
    )


def test_report_part_files_preserve_row_order(
    spark_at_scale, sample_dir, awkward_dir, tmp_path, caplog
):
    referral_audit_report(spark_at_scale, sample_dir, str(tmp_path))
    with caplog.at_level(logging.INFO, "vouchguard"):
        report = referral_audit_report(spark_at_scale, awkward_dir, str(tmp_path))
    assert "Wrote 300 report rows" in caplog.text
    parts = [csv_rows(tmp_path / name) for name in data_files(tmp_path)]
    assert len(parts) > 1
    assert all(part[0] == report.columns for part in parts)
    for fields, row in zip(
        [fields for part in parts for fields in part[1:]], rows_of(report), strict=True
    ):
        for field, value in zip(fields, row, strict=True):
            assert str("" if value is None else value) in (field, f"{field}000")


def test_single_file_report_matches_returned_records(
    spark_at_scale, awkward_dir, tmp_path
):
    (tmp_path / "audit_report.csv").write_text("an earlier report")
    (tmp_path / "unrelated.txt").write_text("stays")
    records = rows_of(report_csv_file(spark_at_scale, awkward_dir, str(tmp_path)))
    assert (tmp_path / "audit_report.csv").read_bytes().decode() == "".join(
        f"{text}\n" for _, text in records
    )
    assert data_files(tmp_path) == ["audit_report.csv", "unrelated.txt"]


def test_profiling_skips_missing_source_and_deletes_its_stale_output(
    spark, awkward_dir, tmp_path, caplog
):
    output_dir = tmp_path / "output"
    profile_source_tables(spark, awkward_dir, str(output_dir))
    profile = profile_source_tables(
        spark, write_input_with_overrides(tmp_path, lead_log=None), str(output_dir)
    )
    assert "Skipping lead_log" in caplog.text
    table_names = sorted(set(SOURCES) - {"lead_log"})
    assert data_files(output_dir) == [
        f"profiles/profile_{name}.csv" for name in ["all_tables", *table_names]
    ]
    header, *combined_rows = csv_rows(output_dir / "profiles/profile_all_tables.csv")
    assert header == profile.columns
    assert combined_rows == [
        list(map(str, row))
        for row in sorted(rows_of(profile), key=lambda row: (row[-1], row[0]))
    ]
    assert combined_rows == [
        row
        for name in table_names
        for row in csv_rows(output_dir / f"profiles/profile_{name}.csv")[1:]
    ]


def test_profiling_without_sources_returns_no_rows(spark, tmp_path):
    assert profile_source_tables(spark, str(tmp_path)).count() == 0


def test_rerun_overwrites_partial_output(spark, awkward_dir, tmp_path):
    for partial_file in (
        "profiles/output=profile_user_logs/part-0.csv",
        "audit_report/part-99999.csv",
    ):
        (tmp_path / partial_file).parent.mkdir(parents=True)
        (tmp_path / partial_file).write_text("half written")
    outputs = profile_then_audit_run(spark, awkward_dir, str(tmp_path), str(tmp_path))
    assert_matches_sql(outputs, get_reference_sql(profile_then_audit_run), awkward_dir)
    assert not any(
        "half written" in (tmp_path / name).read_text() for name in data_files(tmp_path)
    )


def test_audit_does_not_run_when_profiling_fails(spark, awkward_dir, tmp_path):
    (tmp_path / "blocked").write_text("a file where the profile folder should be")
    with pytest.raises(Exception, match="blocked"):
        profile_then_audit_run(
            spark, awkward_dir, f"{tmp_path}/blocked", f"{tmp_path}/report"
        )
    assert not (tmp_path / "report").exists()


def test_audit_errors_list_missing_sources(spark, tmp_path, caplog):
    lines = [
        line
        for line in edge_case_tables()["export_lines"]
        if line["source_table"] != "user_logs"
    ]
    input_dir = write_input_with_overrides(tmp_path, lead_log=None, export_lines=lines)
    with pytest.raises(MissingSourceError, match="lead_log$"):
        referral_audit_report(spark, input_dir)
    with pytest.raises(MissingSourceError, match="user_logs$"):
        audit_csv_export(spark, input_dir)
    assert (
        profile_csv_export(spark, input_dir)
        .filter("table_name = 'user_logs'")
        .isEmpty()
    )
    assert "Skipping user_logs" in caplog.text


def test_cleaning_rejects_duplicate_lookup_keys(spark, tmp_path):
    with pytest.raises(DuplicateKeyError, match="referral_rewards"):
        clean_source_tables(
            spark,
            write_input_with_overrides(
                tmp_path, referral_rewards=[{"id": 1}, {"id": 1}]
            ),
        )


def test_repeated_ingest_loads_or_quarantines_each_line_once(
    spark, awkward_dir, tmp_path
):
    first_result = rows_of(csv_ingest_quarantine(spark, awkward_dir, str(tmp_path)))
    assert (
        rows_of(csv_ingest_quarantine(spark, awkward_dir, str(tmp_path)))
        == first_result
    )
    text_by_line_id = {
        line["line_id"]: line["line_text"]
        for line in edge_case_tables()["export_lines"]
    }
    rejected = [
        (*line, text_by_line_id[line[0]])
        for line in first_result
        if line[-1] != "accepted"
    ]
    assert {line[3] for line in rejected} == {
        "field_count",
        "bad_value",
        "missing_key",
        "repeated_key",
    }
    assert rows_of(spark.read.parquet(f"{tmp_path}/quarantine")) == rejected
    loaded = collect_records(
        load_source_tables(spark, f"{tmp_path}/tables", optional=["campaigns"])
    )
    accepted_counts = Counter(
        source for _, source, _, outcome in first_result if outcome == "accepted"
    )
    assert {table["table_name"]: table["row_count"] for table in loaded} == {
        **accepted_counts,
        "campaigns": None,
    }


def test_validation_splits_all_referrals_into_valid_and_flagged(
    spark, awkward_dir, tmp_path
):
    violations = rows_of(referral_validation(spark, awkward_dir, str(tmp_path)))
    valid, flagged = (
        rows_of(spark.read.parquet(f"{tmp_path}/{kind}_referrals"))
        for kind in ("sound", "doubtful")
    )
    assert [row[0] for row in flagged] == sorted(
        {referral_id for referral_id, _ in violations}
    )
    all_referral_ids = sorted(
        row["referral_id"] for row in edge_case_tables()["user_referrals"]
    )
    assert sorted(row[0] for row in valid + flagged) == all_referral_ids


def test_backfill_rewrites_only_incomplete_and_requested_partitions(
    spark, awkward_dir, tmp_path
):
    table_dir = tmp_path / "audit_report_by_month"
    initial_rows = rows_of(report_monthly_backfill(spark, awkward_dir, str(tmp_path)))
    initial_files = set(data_files(table_dir))
    shutil.rmtree(table_dir / "report_month=2025-03")
    next(table_dir.glob("report_month=2025-04/_FINISHED*")).unlink()
    (table_dir / "report_month=2025-04/part-99999.parquet").write_text("half written")
    assert (
        rows_of(
            report_monthly_backfill(spark, awkward_dir, str(tmp_path), redo=["unknown"])
        )
        == initial_rows
    )
    rewritten = {
        name.split("/")[0].removeprefix("report_month=")
        for name in initial_files ^ set(data_files(table_dir))
    }
    assert rewritten == {"2025-03", "2025-04", "unknown"}


def test_reprocessing_includes_referrals_at_month_boundaries(
    spark, awkward_dir, tmp_path
):
    initial_rows = rows_of(report_monthly_backfill(spark, awkward_dir, str(tmp_path)))
    for months in (["2025-02", "2025-12"], ["2025-01", "2026-01"], []):
        assert set(months) <= {row[0] for row in initial_rows}
        assert (
            rows_of(
                report_monthly_backfill(spark, awkward_dir, str(tmp_path), redo=months)
            )
            == initial_rows
        )


def test_reprocessing_clears_partition_with_no_remaining_referrals(
    spark, awkward_dir, tmp_path
):
    initial_rows = rows_of(report_monthly_backfill(spark, awkward_dir, str(tmp_path)))
    dated_rows = [
        row for row in edge_case_tables()["user_referrals"] if row["referral_at"]
    ]
    result = report_monthly_backfill(
        spark,
        write_input_with_overrides(tmp_path, user_referrals=dated_rows),
        str(tmp_path),
        ["unknown"],
    )
    assert [row[:4] for row in rows_of(result)] == [
        row[:4] for row in initial_rows[:-1]
    ]
    assert_matches_sql(
        result, get_reference_sql(report_monthly_backfill), tmp_path / "input"
    )
    with pytest.raises(ValueError, match="partition labels"):
        report_monthly_backfill(
            spark, awkward_dir, str(tmp_path), redo=["../elsewhere"]
        )


def test_reprocessing_changed_input_keeps_referrals_and_row_numbers_unique(
    spark, tmp_path
):
    table_dir = tmp_path / "audit_report_by_month"

    def reprocess_april_and_verify(**months):
        referrals = [
            {"referral_id": key, "referral_at": instant(f"2025-0{month}-15")}
            for key, month in months.items()
        ]
        report_monthly_backfill(
            spark,
            write_input_with_overrides(tmp_path, user_referrals=referrals),
            str(tmp_path),
            ["2025-04"],
        )
        stored = spark.read.parquet(str(table_dir)).select(
            "referral_details_id", "referral_id", "report_month"
        )
        assert rows_of(stored) == [
            (n, key, f"2025-0{month}")
            for n, (key, month) in enumerate(months.items(), 1)
        ]

    reprocess_april_and_verify(a=2, c=3, d=4)
    february_files = data_files(table_dir / "report_month=2025-02")
    reprocess_april_and_verify(a=2, b=4, c=3, d=4)
    reprocess_april_and_verify(a=2, b=4, c=4, d=5)
    assert data_files(table_dir / "report_month=2025-02") == february_files


def test_storage_without_concat_support_fails_before_reading_input(
    spark, tmp_path, monkeypatch
):
    # Without a mount, Hadoop's checksummed local filesystem lacks concat support, just like an object store.
    monkeypatch.setattr(FileStore, "mounted_path", lambda self, path: None)
    with pytest.raises(UnsupportedStorageError, match="ordered parts"):
        report_csv_file(spark, f"{tmp_path}/no input", str(tmp_path))
    with pytest.raises(UnsupportedStorageError):
        profile_then_audit_run(
            spark,
            f"{tmp_path}/no input",
            str(tmp_path),
            str(tmp_path),
            single_file=True,
        )
    assert not data_files(tmp_path)


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("vouchguard.cli.build_session", lambda: spark)
    options = [
        "--input-dir",
        awkward_dir,
        "--per-club",
        "1",
        "--save-result",
        f"{tmp_path}/result",
    ]
    assert main(["top_suspect_referrers", *options]) == 0
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/result").select("club_rank").distinct()
    ) == [(1,)]
    assert (
        main(
            [
                "referral_audit_report",
                "--input-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_cli_requires_output_dir_for_publishing_job(capsys):
    with pytest.raises(SystemExit):
        main(["referral_audit_report", "--input-dir", "anywhere"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_cli_help_and_readme_list_every_job():
    for listing in (
        build_parser().format_help(),
        (Path(__file__).parents[1] / "README.md").read_text(),
    ):
        assert all(name in listing for name in all_jobs())
