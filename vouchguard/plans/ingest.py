"""Ingest raw CSV exports into typed tables. Every line is either accepted or quarantined with a reason."""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.rendering import format_timestamp_ntz
from vouchguard.functions.sqltext import identifier
from vouchguard.functions.times import to_utc_ntz
from vouchguard.operators.cleaning import normalize_nulls
from vouchguard.operators.joins import lookup_join, union_all
from vouchguard.plans.report import build_report, publish_report
from vouchguard.registry import job
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.csv_lines import (
    DEFECT_BAD_VALUE,
    FIELD_COUNT,
    extract_file_headers,
    parse_lines,
    read_export_lines,
    select_typed_rows,
)
from vouchguard.sources.loading import Tables, check_tables_exist, read_tables
from vouchguard.sources.tables import create_literal_df, write_table
from vouchguard.sources.text_lines import FILE_COLUMNS, LINE_COLUMNS
from vouchguard.workspace import generate_unique_path, run_concurrently, scratch

ACCEPTED = "accepted"
DUPLICATE_KEY = "repeated_key"


class IngestResult(NamedTuple):
    """The persisted typed tables, including line-level lineage columns, and the quarantine table."""

    accepted: Tables
    quarantine: DataFrame

    def tables(self) -> Tables:
        """Return the seven source tables with only their declared columns."""
        return {
            source: df.select(*SOURCES[source]) for source, df in self.accepted.items()
        }

    def outcomes(self) -> DataFrame:
        """Return each data line's outcome: accepted, or the reason it was quarantined."""
        accepted = union_all(df.select(*LINE_COLUMNS) for df in self.accepted.values())
        return accepted.withColumn("outcome", F.lit(ACCEPTED)).unionByName(
            self.quarantine.drop("line_text")
        )


def find_present_sources(lines: DataFrame) -> set[str]:
    """Return the known source names that appear in the ``source_table`` column."""
    known_sources = lines.select("source_table").filter(
        F.col("source_table").isin(*SOURCES)
    )
    return {source for (source,) in known_sources.distinct().collect()}


def ingest(
    lines: DataFrame, output_dir: str, required: Collection[str] = ()
) -> IngestResult:
    """Write valid lines to ``tables/<source>.parquet`` and the rest to ``quarantine``, overwriting both.

    Valid lines are deduplicated by key, keeping the lowest ``line_id``. The ``tables`` directory can be
    used as the input directory of any other job. Nothing is written if a ``required`` source has no file.
    """
    spark = lines.sparkSession
    with scratch(spark) as materialize:
        headers = extract_file_headers(lines, materialize)
        check_tables_exist(find_present_sources(headers), required, (), "the export")
        parsed = materialize(
            parse_lines(lines, SOURCES, headers).drop("line_text"),
            partition_by=["source_table"],
        )
        valid_lines = parsed.filter("defect IS NULL")
        key_columns = ["source_table", "key"]
        duplicate_keys = materialize(
            valid_lines.groupBy(*key_columns)
            .agg(F.min("line_id").alias("first_line_id"))
            .filter(F.count("*") > 1)
        )
        duplicate_candidates = lookup_join(
            valid_lines, duplicate_keys, key_columns, spread_by="line_id", how="inner"
        )
        duplicates = materialize(
            duplicate_candidates.filter("line_id > first_line_id").select(
                *LINE_COLUMNS, F.lit(DUPLICATE_KEY).alias("outcome")
            )
        )
        rejection_reasons = materialize(
            duplicates.union(
                parsed.filter("defect IS NOT NULL").select(*LINE_COLUMNS, "defect")
            )
        )
        rejected_lines = lookup_join(
            lines, rejection_reasons, LINE_COLUMNS, spread_by="line_id", how="inner"
        )
        outputs = {
            "quarantine": rejected_lines.select(*LINE_COLUMNS, "outcome", "line_text")
        }
        for source in SOURCES:
            source_duplicates = duplicates.filter(F.col("source_table") == source)
            deduplicated = select_typed_rows(valid_lines, source, *LINE_COLUMNS).join(
                source_duplicates, "line_id", "left_anti"
            )
            outputs[f"tables/{source}.parquet"] = deduplicated.select(
                *SOURCES[source], *LINE_COLUMNS
            )
        write_tasks = [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in outputs.items()
        ]
        quarantine, *accepted = run_concurrently(spark, write_tasks)
    return IngestResult(dict(zip(SOURCES, accepted, strict=True)), quarantine)


@job
def load_source_tables(
    spark: SparkSession,
    input_dir: str,
    required: Sequence[str] = tuple(SOURCES),
    optional: Sequence[str] = (),
    line_breaks_in: Sequence[str] = (),
) -> DataFrame:
    """Load the named tables and return control totals for each: row count, null count and total string length.

    A missing required table raises an error naming it; a missing optional table produces a warning and no totals.
    Multiline CSV records are supported only for the tables listed in ``line_breaks_in``.
    """
    raw_tables = read_tables(
        spark, input_dir, required, optional, line_breaks_in=line_breaks_in
    )
    tables = {name: normalize_nulls(df) for name, df in raw_tables.items()}
    skipped = ((name, False) for name in optional if name not in tables)
    totals = [create_literal_df(spark, skipped, "table_name string, is_loaded boolean")]
    for table, df in tables.items():
        null_count_exprs = [
            f"count_if({identifier(name)} IS NULL)" for name in df.columns
        ]
        char_count_exprs = [
            f"nvl(sum(length({identifier(name)})), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        totals.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.lit(True).alias("is_loaded"),
                F.count("*").alias("row_count"),
                F.expr(" + ".join(null_count_exprs)).alias("null_cells"),
                F.expr(" + ".join(["0L", *char_count_exprs])).alias("text_chars"),
            )
        )
    return union_all(totals)


@job
def csv_header_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each raw file's header with its source's declared columns to detect schema drift before loading."""
    source_columns = ((source, list(names)) for source, names in SOURCES.items())
    declared = create_literal_df(
        spark, source_columns, "source_table string, declared array<string>"
    )
    headers = extract_file_headers(read_export_lines(spark, input_dir)).join(
        F.broadcast(declared), "source_table"
    )
    return headers.select(
        *FILE_COLUMNS,
        F.array_join(F.sort_array(F.array_except("declared", "header")), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(F.array_except("header", "declared")), ",").alias(
            "extra_columns"
        ),
        (F.col("header") == F.col("declared")).alias("matches_exactly"),
        "data_lines",
    )


@job
def csv_permissive_read(
    spark: SparkSession, input_dir: str, source: str = "user_referrals"
) -> DataFrame:
    """Parse every data line of a source's raw files into a typed row. Unparseable fields become null."""
    is_malformed = F.coalesce(
        F.col("defect").isin(FIELD_COUNT, DEFECT_BAD_VALUE), F.lit(False)
    )
    parsed = parse_lines(read_export_lines(spark, input_dir), [source])
    typed = select_typed_rows(
        parsed, source, "line_id", is_malformed.alias("is_malformed")
    )
    return typed.select("line_id", *SOURCES[source], "is_malformed")


@job
def csv_ingest_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines from the raw files into typed tables, quarantine the rest, and return each line's outcome."""
    return ingest(
        read_export_lines(spark, input_dir), output_dir or generate_unique_path(spark)
    ).outcomes()


@job
def audit_csv_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the audit directly on raw files: quarantine invalid lines, evaluate the rest, and publish the report."""
    output_dir = output_dir or generate_unique_path(spark)
    ingested = ingest(read_export_lines(spark, input_dir), output_dir, required=SOURCES)
    return publish_report(build_report(ingested.tables()), output_dir)


def _serialize_rows(source: str, rows: DataFrame) -> DataFrame:
    string_columns = (
        (
            format_timestamp_ntz(to_utc_ntz(name), digits_per_step=6)
            if dtype == "timestamp"
            else F.col(name).cast("string")
        )
        for name, dtype in rows.dtypes
    )
    row_text = F.array_join(F.array(*string_columns), " | ", null_replacement="")
    return rows.select(F.lit(source).alias("source_table"), row_text.alias("row_text"))


@job
def load_damaged_csv_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every data line of the raw files into ``<output_dir>/tables`` and return each stored row as a string.

    No lines are rejected, and a malformed line does not affect the others: an unclosed quote terminates at
    the end of its line, mixed line endings are allowed, and unparseable fields become null.
    """
    tables_dir = f"{output_dir or generate_unique_path(spark)}/tables"
    with scratch(spark) as materialize:
        lines = read_export_lines(spark, input_dir)
        typed = parse_lines(
            lines, SOURCES, extract_file_headers(lines, materialize)
        ).drop("line_text", "key", "defect")
        parsed = materialize(typed, partition_by=["source_table"])
        write_tasks = [
            partial(
                write_table,
                select_typed_rows(parsed, source),
                f"{tables_dir}/{source}.parquet",
            )
            for source in SOURCES
        ]
        return union_all(
            map(_serialize_rows, SOURCES, run_concurrently(spark, write_tasks))
        )
