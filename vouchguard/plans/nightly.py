"""The main entry point: profile the sources, then audit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.plans.profiles import PROFILES_FOLDER, profile_source_tables
from vouchguard.plans.report import (
    REPORT_FILE,
    REPORT_NAME,
    referral_audit_report,
    report_csv_file,
)
from vouchguard.registry import job
from vouchguard.sources.csv_files import (
    read_csv,
    read_written_csv,
    require_single_file_store,
)
from vouchguard.workspace import generate_unique_path


def _count_profiles(spark: SparkSession, folder: str) -> DataFrame:
    published = read_written_csv(spark, folder)
    name = F.regexp_replace("_metadata.file_name", r"\.csv\z", "")
    counts = (
        published.select(name.alias("output_name"))
        .groupBy("output_name")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("column_count", F.lit(len(published.columns)))


def _count_report(spark: SparkSession, path: str, single_file: bool) -> DataFrame:
    published = (
        read_csv(spark, path, line_breaks=True)
        if single_file
        else read_written_csv(spark, path)
    )
    counts = published.select(
        F.lit(REPORT_NAME).alias("output_name"), F.count("*").alias("row_count")
    )
    return counts.withColumn("column_count", F.lit(len(published.columns)))


@job
def profile_then_audit_run(
    spark: SparkSession,
    input_dir: str,
    profile_dir: str | None = None,
    report_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Publish the profiles and then the audit report, and return row and column counts for the nine outputs.

    The report is a directory of ordered part files, or audit_report.csv if ``single_file`` is set. The audit
    doesn't start if profiling fails. Each step fully overwrites its outputs, so an interrupted run is
    safe to retry.
    """
    profile_dir = profile_dir or generate_unique_path(spark)
    report_dir = report_dir or generate_unique_path(spark)
    audit, report_name = (
        (report_csv_file, REPORT_FILE)
        if single_file
        else (referral_audit_report, REPORT_NAME)
    )
    if single_file:
        require_single_file_store(spark, report_dir)
    profile_source_tables(spark, input_dir, profile_dir)
    audit(spark, input_dir, report_dir)

    profiles = _count_profiles(spark, f"{profile_dir}/{PROFILES_FOLDER}").withColumn(
        "step", F.lit(1)
    )
    report = _count_report(
        spark, f"{report_dir}/{report_name}", single_file
    ).withColumn("step", F.lit(2))
    return profiles.unionByName(report).select(
        "output_name", "step", "row_count", "column_count"
    )
