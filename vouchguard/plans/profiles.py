"""Data profiling jobs that summarize each column before it is used downstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import utc_month
from vouchguard.operators.drift import compute_monthly_drift
from vouchguard.operators.profiling import (
    PROFILE_SCHEMA,
    profile_ranges,
    profile_tables,
    profile_untyped,
    top_text_values,
)
from vouchguard.operators.text_census import (
    profile_null_markers,
    profile_string_formats,
)
from vouchguard.plans.ingest import find_present_sources
from vouchguard.registry import job
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.csv_files import add_summary_csvs, write_summary_csv
from vouchguard.sources.csv_lines import (
    extract_file_headers,
    explode_fields,
    read_export_lines,
)
from vouchguard.sources.loading import check_tables_exist, load_table, read_tables
from vouchguard.sources.tables import create_literal_df
from vouchguard.workspace import generate_unique_path, store

PROFILES_FOLDER = "profiles"
PROFILE_PREFIX = "profile_"
COMBINED_PROFILE = "profile_all_tables"


def publish_profile(profile: DataFrame, output_dir: str) -> DataFrame:
    """Write ``profile_<source>.csv`` for each source and ``profile_all_tables.csv``; return the profile.

    The files replace all earlier ones in ``<output_dir>/profiles``.
    """
    stored = store(profile)
    folder = f"{output_dir}/{PROFILES_FOLDER}"
    write_summary_csv(stored, folder, COMBINED_PROFILE, ["table_name", "column_name"])
    source_profiles = stored.filter(F.col("table_name").isin(*SOURCES))
    add_summary_csvs(
        source_profiles,
        folder,
        F.concat(F.lit(PROFILE_PREFIX), "table_name"),
        ["column_name"],
    )
    return stored


@job
def profile_source_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the type, null count, distinct count, range and sample values for every column of the seven sources.

    Types come from the files, not the declared schemas. A missing source is skipped with a warning.
    """
    tables = read_tables(spark, input_dir, optional=SOURCES, declared=False)
    profile = (
        profile_tables(tables)
        if tables
        else create_literal_df(spark, [], PROFILE_SCHEMA)
    )
    return publish_profile(profile, output_dir or generate_unique_path(spark))


@job
def profile_csv_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the profile of raw files with unknown schemas, inferring each column's type from all rows."""
    lines = read_export_lines(spark, input_dir)
    headers = extract_file_headers(lines)
    check_tables_exist(find_present_sources(headers), (), SOURCES, input_dir)
    row_counts = headers.groupBy("source_table").agg(
        F.sum("data_lines").alias("row_count")
    )
    column_names = headers.select(
        "source_table", F.explode("header").alias("column_name")
    ).distinct()
    columns = column_names.join(row_counts, "source_table").withColumnRenamed(
        "source_table", "table_name"
    )
    fields = explode_fields(lines, headers).withColumnRenamed(
        "source_table", "table_name"
    )
    return publish_profile(
        profile_untyped(fields, columns), output_dir or generate_unique_path(spark)
    )


@job
def profile_shared_tables(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = ("orders", "lineitem", "events", "documents"),
) -> DataFrame:
    """Compute exact counts and typed ranges for tables outside the referral programme, treating NaN as missing."""
    return profile_ranges(read_tables(spark, input_dir, tables, declared=False))


@job
def null_marker_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the null markers in each string column, including near matches that cleaning doesn't catch."""
    return profile_null_markers(read_tables(spark, input_dir, SOURCES))


@job
def profile_top_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three most frequent values in each string column, which also reveal hot keys."""
    return top_text_values(read_tables(spark, input_dir, SOURCES))


@job
def profile_text_formats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the formats and lengths in each string column to find unhashed names, padded keys and pasted notes."""
    return profile_string_formats(read_tables(spark, input_dir, SOURCES))


@job
def profile_monthly_drift(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = (
        "referral_source",
        "referral_reward_id",
        "user_referral_status_id",
    ),
) -> DataFrame:
    """Measure drift in the missing values and distributions of referral columns from one UTC month to the next."""
    referrals = load_table(spark, input_dir, "user_referrals")
    return compute_monthly_drift(
        referrals, utc_month("referral_at"), columns
    ).withColumnRenamed("month", "referral_month")
