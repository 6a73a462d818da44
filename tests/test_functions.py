"""Tests for column expressions and column-level cleaning."""

import csv
import random
from datetime import date, datetime
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import instant, collect_records, rows_of
from vouchguard.functions.parsing import (
    first_number,
    parse_as,
    parse_flag,
    parse_id,
    split_csv,
)
from vouchguard.functions.rendering import (
    format_timestamp_ntz,
    format_csv_record,
    format_double,
)
from vouchguard.functions.times import (
    HOUR,
    known_zone,
    to_local_ntz,
    month_label,
    time_bucket_start,
    utc_date,
)
from vouchguard.operators.cleaning import capitalise, fill_nulls, normalize_nulls

VALUE = "value"


def assert_maps(spark, expression, expected, type_name="string"):
    """Assert that an expression over the ``value`` column maps each key of ``expected`` to its value."""
    input_df = spark.createDataFrame(
        list(enumerate(expected)), f"place int, value {type_name}"
    )
    results = [
        result
        for _, result in rows_of(input_df.select("place", expression.alias("result")))
    ]
    assert dict(zip(expected, results, strict=True)) == expected


def test_normalize_nulls_replaces_only_exact_null_markers(spark):
    null_markers = ["null", "NULL", "Null", "NaN", "nan", "", "   ", " null ", None]
    non_null_values = ["nULL", "NAN", "N/A", "nullable", " 102 ", "\tnull", "null\n"]
    df = spark.createDataFrame(
        [(text,) for text in null_markers + non_null_values], "`odd. name` string"
    )
    normalized_df = normalize_nulls(df)
    assert rows_of(normalized_df) == [(None,)] * len(null_markers) + [
        (text,) for text in sorted(non_null_values)
    ]
    assert rows_of(normalize_nulls(normalized_df)) == rows_of(normalized_df)


def test_normalize_nulls_replaces_nan_only_when_enabled(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "number double")
    assert normalize_nulls(df).filter("number IS NULL").count() == 0
    assert rows_of(normalize_nulls(df, nan_is_null=True)) == [(None,), (1.5,)]


def test_capitalise_treats_only_spaces_as_word_boundaries(spark):
    df = spark.createDataFrame(
        [(" éVA  d'ARC-x\ty", "CLUB north")], "name string, club string"
    )
    assert rows_of(capitalise(df, ["name"])) == [(" Éva  D'arc-x\ty", "CLUB north")]


def test_fill_nulls_applies_column_defaults_and_rejects_type_mismatches(spark):
    df = spark.createDataFrame(
        [(None, None, None, None)], "name string, days int, flag boolean, id string"
    )
    assert rows_of(fill_nulls(df, {"name": "?", "days": 0, "flag": False})) == [
        ("?", 0, False, None)
    ]
    for invalid_defaults in (
        {"days": "none"},
        {"days": True},
        {"days": 0.5},
        {"name": 0},
    ):
        with pytest.raises(TypeError):
            fill_nulls(df, invalid_defaults)


def test_first_number_ignores_sign_fraction_and_overflow(spark):
    expected = {
        "10 days": 10,
        "x5y6": 5,
        "-5": 5,
        "1.5": 1,
        "003": 3,
        "2147483647": 2**31 - 1,
    }
    assert_maps(
        spark,
        first_number(VALUE),
        expected | dict.fromkeys(["2147483648", "none", "٣", None]),
    )


def test_parse_id_accepts_only_integers_with_optional_spaces_sign_and_leading_zeros(
    spark,
):
    expected = {" 102 ": 102, "0101": 101, "+7": 7, "-7": -7, "0" * 30 + "1": 1}
    assert_maps(
        spark,
        parse_id(VALUE),
        expected | dict.fromkeys(["promo", "1.0", "1e2", "\t1", "1\n", "9" * 20]),
    )


def test_parse_flag_accepts_common_boolean_strings(spark):
    expected = {
        "true": True,
        "Y": True,
        "1": True,
        "FALSE": False,
        " no\t": False,
        "unsure": None,
        None: None,
    }
    assert_maps(spark, parse_flag(VALUE), expected)


def test_parse_as_requires_valid_dates_and_timestamps_in_export_format(spark):
    invalid = [
        "2025-02-30T10:00:00Z",
        "2025-03-07T24:00:00Z",
        "2025-03-07T23:59:60Z",
        "2025-03-07 09:15:02",
        "2025",
    ]
    expected = {
        "2025-03-07T09:15:02.25Z": instant("2025-03-07T09:15:02.250")
    } | dict.fromkeys(invalid)
    assert_maps(spark, parse_as(F.col(VALUE), "timestamp"), expected)
    assert_maps(
        spark,
        parse_as(F.col(VALUE), "date"),
        {"2024-02-29": date(2024, 2, 29), "2025-02-29": None},
    )


def test_csv_records_round_trip(spark):
    rng = random.Random(1)
    rows = [
        tuple("".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(3))
        for _ in range(300)
    ]
    rows.append(('"' * 20_000, "x," * 20_000, ""))
    df = spark.createDataFrame(rows, "a string, b string, c string").withColumn(
        "line", format_csv_record(["a", "b", "c"])
    )
    for *fields, line, parsed_fields in rows_of(
        df.withColumn("fields", split_csv(F.col("line")))
    ):
        assert parsed_fields == fields == next(csv.reader([line]))


def test_split_csv_closes_unterminated_quotes_and_keeps_stray_quotes_literal(spark):
    # Intentionally malformed CSV lines.
    expected = {
        'a,"b,""c': ["a", 'b,"c'],
        'a"b,"': ['a"b', ""],
        '"a"b,c': ['"a"b', "c"],
    }
    assert_maps(spark, split_csv(F.col(VALUE)), expected)


def test_format_double_uses_shortest_decimal_without_exponent(spark):
    rng = random.Random(2)
    numbers = [2.0, -0.5, 1e7, -12345678.9, 0.0001, 0.00001234, 1e15, 1e16, -1.5e300]
    numbers += [0.0, 0.00001, 1e20, 2e23, 0.1 + 0.2]
    numbers += [
        round(rng.uniform(-1, 1), 6) * 10 ** rng.randrange(-6, 12) for _ in range(200)
    ]
    expected = {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
    assert (expected[0.00001], expected[1e20]) == ("0.00001", "100000000000000000000.0")
    assert_maps(
        spark,
        format_double(F.col(VALUE)),
        expected | {float("inf"): "inf", None: None},
        "double",
    )


def test_format_timestamp_ntz_pads_fractional_seconds_to_step_size(spark):
    # The first timestamp falls in a DST gap in the session time zone.
    expected = {
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
        "2025-03-07 09:15:02.25": "2025-03-07 09:15:02.250",
        "2025-03-07 09:15:02.2501": "2025-03-07 09:15:02.250100",
    }
    assert_maps(
        spark,
        format_timestamp_ntz(F.col(VALUE).cast("timestamp_ntz"), digits_per_step=3),
        expected,
    )


@pytest.mark.parametrize(
    "zone", ["Asia/Kathmandu", "Australia/Sydney", "America/New_York"]
)
def test_to_local_ntz_handles_dst_transitions(spark, zone):
    texts = [
        "2025-03-09T02:30",
        "2025-04-05T15:30",
        "2025-04-05T16:30",
        "2025-11-02T05:30",
        "2025-11-02T06:30:00.5",
    ]
    expected = {
        instant(text): instant(text).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for text in texts
    }
    assert_maps(
        spark, to_local_ntz(VALUE, F.lit(zone)), expected | {None: None}, "timestamp"
    )


def test_known_zone_accepts_only_exact_names_supported_by_spark(spark):
    invalid = [
        "Asia/Nowhere",
        "asia/jakarta",
        "Asia/Jakarta ",
        "+07:00",
        "PST",
        "SystemV/EST5",
        None,
    ]
    assert_maps(
        spark,
        known_zone(VALUE),
        {"Asia/Jakarta": "Asia/Jakarta", "EST": "EST"} | dict.fromkeys(invalid),
    )
    zones_df = spark.createDataFrame(
        [(name,) for name in available_timezones()], "value string"
    )
    records = collect_records(
        zones_df.select(
            to_local_ntz(F.lit(instant("2025-01-01")), known_zone(VALUE)).alias("clock")
        )
    )
    assert sum(
        isinstance(record["clock"], datetime) for record in records
    ) > 0.98 * len(records)


def test_dates_months_and_time_buckets_use_utc(spark):
    pre_epoch = instant("1969-12-31T23:59:59.5")
    month_start = instant("2025-03-01T00:10")
    assert_maps(
        spark,
        month_label(utc_date(VALUE)),
        {pre_epoch: "1969-12", month_start: "2025-03", None: "unknown"},
        "timestamp",
    )
    expected_buckets = {
        pre_epoch: instant("1969-12-31T23:00"),
        month_start: instant("2025-03-01T00:00"),
    }
    assert_maps(spark, time_bucket_start(VALUE, HOUR), expected_buckets, "timestamp")
