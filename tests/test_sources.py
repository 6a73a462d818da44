"""Tests for source loading, CSV reads and writes, and persisted tables. The malformed CSV lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import csv_rows, instant, rows_of, session_with
from vouchguard.plans.ingest import load_damaged_csv_files
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.csv_files import write_csv, write_single_file
from vouchguard.sources.csv_lines import read_export_lines
from vouchguard.sources.csv_records import MalformedFileError
from vouchguard.sources.files import FileStore
from vouchguard.sources.loading import (
    MULTILINE_TABLES_SETTING,
    MissingSourceError,
    load_table,
    load_tables,
    read_tables,
)
from vouchguard.sources.tables import BatchTable, KeyedTable


def test_csv_round_trip_preserves_schema_and_rows(spark, awkward_dir, tmp_path):
    for name, df in read_tables(spark, awkward_dir, SOURCES).items():
        write_csv(df.repartition(2), f"{tmp_path}/{name}.csv")
    from_csv = load_tables(
        session_with(spark, {MULTILINE_TABLES_SETTING: ", ".join(SOURCES)}),
        str(tmp_path),
        SOURCES,
    )
    for name, original in load_tables(spark, awkward_dir, SOURCES).items():
        assert from_csv[name].dtypes == original.dtypes
        assert rows_of(from_csv[name]) == rows_of(original)


def test_csv_columns_resolve_by_name_and_invalid_fields_become_null(spark, tmp_path):
    records = [
        "2025-03-07T09:15:02.25Z,x,1",
        "yesterday,x,2",
        "null,x,three",
        "2025-03-07 09:15:02",
    ]
    lines = ["created_at,extra,id", *records]
    (tmp_path / "user_referral_statuses.csv").write_text("\r\n".join(lines))
    assert rows_of(load_table(spark, str(tmp_path), "user_referral_statuses")) == [
        (None, None, None),
        (None, None, instant("2025-03-07T09:15:02")),
        (1, None, instant("2025-03-07T09:15:02.250")),
        (2, None, None),
    ]


def test_schema_inference_treats_null_markers_as_strings(spark, tmp_path):
    (tmp_path / "other.csv").write_text(
        "a,b,c,d,e\n1,2,TRUE,2025-03-07,2025-03-07T09:15:02Z\n2,null,false,,\n"
    )
    types = [
        type_name for _, type_name in load_table(spark, str(tmp_path), "other").dtypes
    ]
    assert types == ["int", "string", "boolean", "date", "timestamp"]


def load_rewards(
    spark,
    input_dir,
    fields,
    line_endings=("\n", "\n"),
    split_size="128m",
    line_breaks=False,
):
    """Write and load a rewards CSV with sequential IDs, using one of `line_endings` for each half of the file."""
    lines = [
        "id,reward_value",
        *(f"{row_id},{field}" for row_id, field in enumerate(fields)),
    ]
    text = "".join(
        line + line_endings[2 * i > len(lines)] for i, line in enumerate(lines)
    )
    (input_dir / "referral_rewards.csv").write_bytes(text.encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": split_size,
        MULTILINE_TABLES_SETTING: "referral_rewards" * line_breaks,
    }
    return load_table(
        session_with(spark, settings), str(input_dir), "referral_rewards"
    ).select("id", "reward_value")


@pytest.mark.parametrize("split", ["200", "128m"])
@pytest.mark.parametrize("ends", [("\r\n", "\n"), ("\n", "\r\n")])
def test_unclosed_quote_and_mixed_line_endings_drop_no_rows_at_any_split_size(
    spark, tmp_path, ends, split
):
    rewards = load_rewards(
        spark, tmp_path, ["plain"] * 9 + ['"cut'] + ["plain"] * 90, ends, split
    )
    assert rows_of(rewards) == list(enumerate(["plain"] * 9 + ["cut"] + ["plain"] * 90))
    assert (rewards.rdd.getNumPartitions() > 3) == (split == "200")


@pytest.mark.parametrize("split", ["200", "128m"])
def test_multiline_mode_preserves_line_breaks_across_input_splits(
    spark, tmp_path, split
):
    values = [
        "plain",
        'a "quote"',
        "a\rb",
        '"\r\n"',
        "two\nlines",
        "many\n\n" * 90 + "end",
    ] * 4
    fields = ['"' + value.replace('"', '""') + '"' for value in values]
    rewards = load_rewards(
        spark, tmp_path, fields, ("\r\n", "\n"), split, line_breaks=True
    )
    assert rows_of(rewards) == list(enumerate(values))
    assert (rewards.rdd.getNumPartitions() > 3) == (split == "200")


def test_schema_inference_handles_multiline_and_short_records(spark, tmp_path):
    (tmp_path / "other.csv").write_text('a,b,c\n1\n2,"x\ny",2.5\n')
    (df,) = read_tables(
        spark, str(tmp_path), ["other"], line_breaks_in=["other"]
    ).values()
    assert df.dtypes == [("a", "int"), ("b", "string"), ("c", "double")]
    assert rows_of(df) == [(1, None, None), (2, "x\ny", 2.5)]


@pytest.mark.parametrize("open_quotes", [1, 2])
def test_unclosed_quote_raises_in_multiline_mode(spark, tmp_path, open_quotes):
    with pytest.raises(
        MalformedFileError, match="Line 3 of .*referral_rewards.csv has a quote"
    ):
        load_rewards(
            spark, tmp_path, ["plain", '"cut', "plain"] * open_quotes, line_breaks=True
        )


def test_malformed_lines_do_not_affect_other_rows(spark, tmp_path):
    files = {
        "referral_rewards.csv": '\nid,reward_value\r\n1,"cut, here\n2,"a ""b""",more\r\n\r\nthree,null\n4\n4',
        "referral_rewards/later/x.txt": 'created_at,id\n2025-03-07T09:15:02.25Z,5,"cut\r\n2025-02-30T00:00:00Z,6\r\n',
    }
    for name, text in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True)
        (tmp_path / "raw" / name).write_bytes(text.encode())
    assert [
        text
        for _, text in rows_of(
            load_damaged_csv_files(spark, f"{tmp_path}/raw", str(tmp_path))
        )
    ] == [
        " |  |  | ",
        "1 | cut, here |  | ",
        '2 | a "b" |  | ',
        "4 |  |  | ",
        "4 |  |  | ",
        "5 |  | 2025-03-07 09:15:02.250000 | ",
        "6 |  |  | ",
    ]
    assert load_table(spark, f"{tmp_path}/tables", "referral_rewards").count() == 7


def test_missing_tables_are_reported_by_name(spark, awkward_dir, caplog):
    with pytest.raises(MissingSourceError, match="absent, gone$"):
        load_tables(spark, awkward_dir, ["gone", "user_logs", "absent"])
    assert list(
        load_tables(spark, awkward_dir, ["user_logs"], optional=["campaigns"])
    ) == ["user_logs"]
    assert "Skipping campaigns" in caplog.text


def test_line_ids_are_sequential_across_splits_and_files(spark, tmp_path):
    files = {
        "lead_log-a +1%.csv": [f"a{i}" for i in range(3000)],
        "lead_log-b.csv": ["", "with\rreturn", "z"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    (tmp_path / "notes.csv").write_text("ignored")
    session = session_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        },
    )
    expected = [
        ("lead_log", name, line) for name, lines in files.items() for line in lines
    ]
    assert rows_of(read_export_lines(session, str(tmp_path))) == [
        (n, *line) for n, line in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("earlier_parts", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 1000])
def test_write_single_file_merges_part_files(spark, tmp_path, count, earlier_parts):
    spark = session_with(spark, {"spark.sql.files.maxPartitionBytes": "2k"})
    path = tmp_path / "with space" / "whole.csv"
    write_single_file(
        spark.range(0, 5000, 1, earlier_parts).selectExpr("'earlier'"), "old", str(path)
    )
    write_single_file(
        spark.range(0, count, 1, 13).selectExpr("concat('é', id)"), "größe", str(path)
    )
    assert csv_rows(path) == [["größe"], *([f"é{number}"] for number in range(count))]
    assert [file.name for file in path.parent.glob("[!.]*")] == ["whole.csv"]
    assert spark.read.text(str(path)).count() == count + 1


def test_write_single_file_uses_filesystem_concat_when_supported(
    spark, tmp_path, monkeypatch
):
    raw_fs_settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    monkeypatch.setattr(FileStore, "mounted_path", lambda self, path: None)
    records = (
        session_with(spark, raw_fs_settings).range(0, 50, 1, 7).selectExpr("string(id)")
    )
    write_single_file(records, "id", f"{tmp_path}/whole.csv")
    assert csv_rows(tmp_path / "whole.csv") == [
        ["id"],
        *([str(number)] for number in range(50)),
    ]


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(spark, tmp_path):
    (tmp_path / "whole.csv").write_text("earlier")
    with pytest.raises(Exception, match="on purpose"):
        write_single_file(
            spark.range(9).selectExpr("string(raise_error('on purpose'))"),
            "id",
            f"{tmp_path}/whole.csv",
        )
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "whole.csv": "earlier"
    }


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.commit(0, spark.range(2))
    spark.range(50, 60).write.parquet(f"{tmp_path}/batch-0000000001")
    reopened = BatchTable(spark, str(tmp_path))
    assert (reopened.next_number(), rows_of(reopened.read())) == (1, [(0,), (1,)])
    reopened.commit(1, spark.range(2, 3))
    reopened.commit(1, spark.range(70, 80))
    assert rows_of(reopened.read()) == [(0,), (1,), (2,)]
    assert rows_of(reopened.read(before=1)) == [(0,), (1,)]


def test_upserts_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], batches_per_snapshot=3)
    expected_states = [{}]
    for batch_id in range(8):
        keys = range(batch_id, 12, batch_id + 1)
        table.commit(
            batch_id,
            spark.range(keys.start, keys.stop, keys.step).withColumn(
                "batch", F.lit(batch_id)
            ),
        )
        expected_states.append(expected_states[-1] | dict.fromkeys(keys, batch_id))
    assert len(list(Path(tmp_path).glob("snapshot-*"))) == 2
    for batch_id, expected_state in enumerate(expected_states):
        assert rows_of(table.read(before=batch_id)) == sorted(expected_state.items())


def test_snapshots_limit_directories_scanned_per_read(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), sorted_by=["id"], batches_per_snapshot=3)
    for batch_id in range(13):
        assert table.next_number() == batch_id
        table.commit(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
    assert rows_of(table.read()) == [(batch_id,) for batch_id in range(13)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
