"""Tests for table profiling across column data types."""

from tests.support import physical_plan, collect_records, rows_of
from vouchguard.operators.dependencies import find_inclusion_dependencies
from vouchguard.operators.profiling import (
    profile_ranges,
    profile_tables,
    top_text_values,
)

MIXED = """
SELECT * FROM VALUES
    (9, 0.0D, true, DATE '2025-03-07', TIMESTAMP '2025-11-02 06:30:00.25Z', TIMESTAMP_NTZ '2025-03-09 02:30:00',
     12345678901234567890.5, ' b', array(1), CAST(NULL AS INT)),
    (10, -0.0D, false, DATE '1969-12-31', TIMESTAMP '2025-11-02 05:30:00Z', NULL,
     12345678901234567890.6, 'NULL', NULL, NULL),
    (10, double('NaN'), NULL, NULL, NULL, NULL, -2.0, 'B', array(1), NULL)
    AS mixed(whole, real, flag, day, instant, clock, exact, `odd.name`, list, nothing)
"""


def test_profile_reports_counts_ranges_and_samples_for_each_type(spark):
    profile = profile_tables({"mixed": spark.sql(MIXED)})
    columns = [
        "column_name",
        "null_percentage",
        "distinct_value_count",
        "min_value",
        "max_value",
        "sample_values",
    ]
    assert rows_of(profile.select(columns)) == [
        (
            "clock",
            66.67,
            1,
            "2025-03-09 02:30:00",
            "2025-03-09 02:30:00",
            "2025-03-09 02:30:00",
        ),
        ("day", 33.33, 2, "1969-12-31", "2025-03-07", "1969-12-31 | 2025-03-07"),
        (
            "exact",
            0.0,
            3,
            "-2.0",
            "12345678901234567890.6",
            "-2.0 | 12345678901234567890.5 | 12345678901234567890.6",
        ),
        ("flag", 33.33, 2, "", "", "False | True"),
        (
            "instant",
            33.33,
            2,
            "2025-11-02 05:30:00",
            "2025-11-02 06:30:00.250000",
            "2025-11-02 05:30:00 | 2025-11-02 06:30:00.250000",
        ),
        ("list", 33.33, 1, "", "", "[1]"),
        ("nothing", 100.0, 0, "", "", ""),
        ("odd.name", 33.33, 2, "", "", " b | B"),
        ("real", 33.33, 1, "0.0", "0.0", "0.0"),
        ("whole", 0.0, 2, "9", "10", "10 | 9"),
    ]


def test_profile_of_empty_table_lists_its_columns(spark):
    assert rows_of(profile_tables({"none": spark.range(0)})) == [
        ("id", "bigint", 0, "", "", 0, 0.0, 0, "", "none")
    ]


def test_profile_ranges_preserves_timestamp_ntz_values(spark):
    ranges = {
        row["column_name"]: row
        for row in collect_records(profile_ranges({"mixed": spark.sql(MIXED)}))
    }
    assert str(ranges["clock"]["max_time"]) == "2025-03-09 02:30:00"
    assert [
        ranges["whole"][name] for name in ("min_number", "max_number", "min_time")
    ] == [9.0, 10.0, None]
    assert [ranges["flag"][name] for name in ("min_number", "null_count")] == [None, 1]


def test_statistics_and_samples_use_single_table_scan(spark, sample_dir):
    tables = {"leads": spark.read.parquet(f"{sample_dir}/lead_log.parquet")}
    for profile in (profile_tables(tables), top_text_values(tables)):
        profile.collect()
        assert (
            physical_plan(profile).split("== Initial Plan ==")[0].count("FileScan") == 1
        )


def test_inclusion_dependencies_support_more_than_64_columns(spark):
    columns = (
        f"concat('{i % 69}-', id % {10 if i < 69 else 5}) AS c{i}" for i in range(70)
    )
    dependencies = find_inclusion_dependencies(
        {"wide": spark.range(20).selectExpr(*columns)}
    )
    assert rows_of(dependencies) == [
        ("wide.c0", "wide.c69", 10, 5, 0.5),
        ("wide.c69", "wide.c0", 5, 5, 1.0),
    ]


def test_null_markers_can_be_treated_as_literal_values(spark):
    tables = {
        "names": spark.sql("SELECT * FROM VALUES ('Null'), (NULL) AS names(name)")
    }
    assert rows_of(profile_tables(tables).select("null_count", "sample_values")) == [
        (2, "")
    ]
    assert rows_of(
        profile_tables(tables, markers_are_null=False).select(
            "null_count", "sample_values"
        )
    ) == [(1, "Null")]
