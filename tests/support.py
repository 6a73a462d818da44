"""Test helpers for writing input tables and comparing results."""

import csv
import importlib
import importlib.util
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vouchguard.sources.catalog import TABLES

# Spark settings that force small inputs through the code paths used for large ones.
AT_SCALE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.vouchguard.skew.sampleFraction": "1.0",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def session_with(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def instant(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_rows(path, table_name, rows):
    """Write dictionaries to one Parquet file using the table's catalog schema; missing columns are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[type_name]
            for name, type_name in TABLES[table_name].items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_rows(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


def collect_records(frame):
    """Collect a DataFrame as dictionaries, converting timezone-aware timestamps to UTC."""
    table = frame.toArrow()
    fields = (
        field.with_type(pa.timestamp("us", "UTC")) if _is_tz_timestamp(field) else field
        for field in table.schema
    )
    return table.cast(pa.schema(fields)).to_pylist()


def _is_tz_timestamp(field):
    return pa.types.is_timestamp(field.type) and field.type.tz is not None


def rows_of(frame):
    """Collect a DataFrame as a sorted list of tuples."""
    return in_order(tuple(record.values()) for record in collect_records(frame))


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def get_reference_sql(job):
    """Return a job's reference query from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_sql(query, data_dir):
    """Run a query in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def _normalize_records(records):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return in_order(tuple(map(strip_timezone, record.values())) for record in records)


def _same(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(frame, query, data_dir):
    expected_table = run_sql(query, data_dir)
    assert frame.columns == expected_table.column_names
    found = _normalize_records(collect_records(frame))
    expected = _normalize_records(expected_table.to_pylist())
    for found_row, expected_row in zip(found, expected, strict=False):
        assert all(
            map(_same, found_row, expected_row)
        ), f"{found_row} instead of {expected_row}"
    assert len(found) == len(expected)


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(frame):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        frame.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
