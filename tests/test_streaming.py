"""Streams reach the batch result whatever the order of arrival, the batch cuts and the stops."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import edge_case_tables
from tests.support import (
    assert_matches_sql,
    instant,
    rows_of,
    session_with,
    get_reference_sql,
    write_rows,
    write_tables,
)
from vouchguard.jvm import java_class
from vouchguard.sources.csv_lines import (
    parse_lines,
    read_export_lines,
    select_typed_rows,
)
from vouchguard.sources.files import FileStore
from vouchguard.sources.tables import BatchTable
from vouchguard.streaming import referrals, reward_log
from vouchguard.streaming.landing import stream_csv_ingest
from vouchguard.streaming.runner import FILES_PER_BATCH_SETTING

TABLES = edge_case_tables(seed=2)
PARTS = 3

STREAMED_TABLES = {
    referrals.stream_referral_audit: ["user_referrals"],
    referrals.stream_referrer_burst_alerts: ["user_referrals"],
    referrals.stream_referral_payment_match: ["user_referrals", "paid_transactions"],
    referrals.stream_status_counts: ["referral_updates"],
    reward_log.stream_reward_state: ["user_referral_logs"],
    reward_log.stream_log_hourly_counts: ["user_referral_logs"],
    reward_log.stream_overdue_grants: ["user_referral_logs"],
}


@pytest.fixture(scope="module")
def file_by_file(spark):
    return session_with(
        spark, {FILES_PER_BATCH_SETTING: "1", "spark.sql.shuffle.partitions": "2"}
    )


def fail_after_next_commit(patch):
    """Make the next table commit the last thing that happens, so that its micro-batch must be replayed."""
    write = FileStore.write

    def write_and_stop(*arguments):
        write(*arguments)
        raise InterruptedError

    patch.setattr(FileStore, "write", write_and_stop)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_late_rows_stops_and_replays_change_nothing(
    file_by_file, tmp_path, monkeypatch, job
):
    streamed = STREAMED_TABLES[job]
    folder = write_tables(
        tmp_path / "input",
        {name: rows for name, rows in TABLES.items() if name not in streamed},
    )
    for name in streamed:
        Path(folder, f"{name}.parquet").mkdir()

    def run_after(*parts):
        for name in streamed:
            for part in parts:
                write_rows(
                    f"{folder}/{name}.parquet/{part}.parquet",
                    name,
                    TABLES[name][part::PARTS],
                )
        return job(file_by_file, folder, str(tmp_path))

    columns = run_after().columns
    run_after(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_commit(patch)
        run_after(1)
    result = run_after(2)
    assert result.columns == columns
    assert_matches_sql(result, get_reference_sql(job), folder)


def test_an_alert_needs_no_further_entry_and_a_timely_grant_withdraws_it(
    file_by_file, tmp_path
):
    standing = {
        "user_referrals": [{"referral_id": "quiet", "user_referral_status_id": 1}],
        "user_referral_statuses": [{"id": 1, "description": "Berhasil"}],
    }
    folder = write_tables(tmp_path / "input", standing)
    ids = count()

    def alerts_after(referral_id, time, flag):
        entry = dict(
            id=next(ids),
            user_referral_id=referral_id,
            created_at=instant(time),
            is_reward_granted=flag,
        )
        write_rows(
            f"{folder}/user_referral_logs.parquet/{entry['id']}.parquet",
            "user_referral_logs",
            [entry],
        )
        return rows_of(
            reward_log.stream_overdue_grants(file_by_file, folder, str(tmp_path))
        )

    assert alerts_after("quiet", "2025-03-01", "FALSE") == []
    assert alerts_after("other", "2025-03-08", "FALSE") == []
    alert = ("quiet", instant("2025-03-01"), instant("2025-03-08"), None)
    assert alerts_after(None, "2025-03-08T00:00:01", "FALSE") == [alert]
    assert alerts_after("quiet", "2025-03-08", "TRUE") == []


def test_hourly_counts_tell_apart_ids_of_any_size_and_sign(spark, tmp_path):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 2**63 - 1]
    entries = [
        {"id": number, "created_at": instant("2025-03-01T10:59")} for number in ids * 2
    ]
    counts = reward_log.stream_log_hourly_counts(
        spark, write_tables(tmp_path, {"user_referral_logs": entries})
    )
    assert rows_of(counts) == [(instant("2025-03-01T10:00"), 9, 0, 9, 9)]


@pytest.mark.parametrize(
    "job",
    [
        referrals.stream_referral_payment_match,
        referrals.stream_status_counts,
        reward_log.stream_log_hourly_counts,
        reward_log.stream_overdue_grants,
    ],
    ids=lambda job: job.__name__,
)
def test_a_small_batch_reads_far_less_than_the_stored_history(spark, tmp_path, job):
    # Small pages and buffers stand in for a long history, and plain reads are the ones that Hadoop counts.
    buffers = {"io.file.buffer.size": "4096", "fs.file.impl.disable.cache": "true"}
    pages = {
        "parquet.page.row.count.limit": "500",
        "parquet.enable.dictionary": "false",
    }
    counted_reads = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    session = session_with(spark, buffers | pages | counted_reads)
    pick = random.Random(0)
    start = instant("2010-01-01")

    def made_up(number):
        ids = dict.fromkeys(
            ["referral_id", "user_referral_id", "transaction_id"],
            f"{pick.getrandbits(128):x}",
        )
        time = start + timedelta(hours=number)
        times = dict.fromkeys(
            ["referral_at", "updated_at", "transaction_at", "created_at"], time
        )
        return {
            "id": pick.getrandbits(60),
            "update_id": number,
            "user_referral_status_id": 1,
            **ids,
            **times,
        }

    def bytes_read():
        statistics = java_class(
            spark, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(counts.getBytesRead() for counts in statistics)

    history = list(map(made_up, range(100_000)))
    streamed = STREAMED_TABLES[job]
    standing = {
        "user_referrals": history[:9],
        "user_referral_statuses": [{"id": 1, "description": "Berhasil"}],
    }
    folder = write_tables(
        tmp_path / "input",
        {name: rows for name, rows in standing.items() if name not in streamed},
    )
    for part, rows in enumerate([history, [made_up(3), made_up(100_001)]]):
        for name in streamed:
            write_rows(f"{folder}/{name}.parquet/{part}.parquet", name, rows)
        before = bytes_read()
        job(session, folder, f"{tmp_path}/output")
    assert (
        0
        < bytes_read() - before
        < sum(file.stat().st_size for file in tmp_path.glob("output/**/*.parquet")) / 5
    )


def test_files_of_one_name_in_different_folders_keep_their_own_headers(spark, tmp_path):
    files = {
        "d1/log.csv": "id,is_reward_granted\n1,TRUE\n",
        "d 2/log.csv": "is_reward_granted,id\nno,2\n",
    }
    for name, text in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True)
        (tmp_path / "landing" / name).write_text(text)
    counts = stream_csv_ingest(spark, f"{tmp_path}/landing", str(tmp_path))
    assert rows_of(counts) == [
        ("d 2/log.csv", 1, 0, 0, None),
        ("d1/log.csv", 1, 0, 1, None),
    ]


def test_landed_files_are_loaded_once(file_by_file, tmp_path, monkeypatch):
    source = "user_referral_logs"
    landing = tmp_path / "landing"
    lines = [
        line | {"file_name": f"log {line['file_name']}"}
        for line in TABLES["export_lines"]
    ]
    files = defaultdict(str)
    for line in sorted(lines, key=lambda line: line["line_id"]):
        if line["source_table"] == source:
            files[line["file_name"]] += f"{line['line_text'] or ''}\n"
    landing.mkdir()

    def run_after(names):
        for name in names:
            (landing / name).write_text(files[name])
        return stream_csv_ingest(file_by_file, str(landing), str(tmp_path))

    first, second, *others = files
    run_after([first])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_commit(patch)
        run_after([second])
    counts = run_after(others)

    parsed = parse_lines(
        read_export_lines(
            file_by_file, write_tables(tmp_path / "input", {"export_lines": lines})
        ),
        [source],
    )
    entries = BatchTable(file_by_file, f"{tmp_path}/landed_log/entries")
    quarantine = BatchTable(file_by_file, f"{tmp_path}/landed_log/quarantine")
    assert rows_of(entries.read()) == rows_of(
        select_typed_rows(parsed.filter("defect IS NULL"), source, "file_name")
    )
    rejected = rows_of(quarantine.read())
    assert len(rejected) == parsed.filter("defect IS NOT NULL").count()
    assert all(
        files[name].split("\n")[number - 1] == text
        for name, number, _, text in rejected
    )
    data_lines = {
        name: len(list(filter(None, text.split("\n")))) - 1
        for name, text in files.items()
    }
    totals = counts.selectExpr("file_name", "loaded_rows + rejected_lines")
    assert dict(rows_of(totals)) == {
        name: total for name, total in data_lines.items() if total > 0
    }
