"""The audit report: one numbered row per referral, with its verdict and local timestamps."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import month_label, utc_date
from vouchguard.operators.joins import Lookup
from vouchguard.operators.numbering import NumberedRows, number_rows
from vouchguard.operators.rules import RuleSet
from vouchguard.plans.enrichment import (
    enrich_referrals,
    local_time,
    prepare_lookups,
    with_local_times,
)
from vouchguard.plans.verdicts import REWARD_RULES, is_invalid, with_verdicts
from vouchguard.registry import job
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.csv_files import (
    to_csv_records,
    require_single_file_store,
    write_csv,
    write_single_file,
)
from vouchguard.sources.loading import Tables, load_table, load_tables
from vouchguard.sources.partitions import backfill
from vouchguard.sources.tables import create_literal_df
from vouchguard.workspace import generate_unique_path, resolve_output_path

log = logging.getLogger(__name__)

REPORT_NAME = "audit_report"
REPORT_FILE = f"{REPORT_NAME}.csv"
REPORT_NUMBER = "referral_details_id"

# The columns after the row number, in the report's established order.
REPORT_COLUMNS = (
    "referral_id",
    "referral_source",
    "referral_source_category",
    "referral_at",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "num_reward_days",
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "transaction_type",
    "updated_at",
    "reward_granted_at",
    "is_business_logic_valid",
    "fraud_reason",
)


def _evaluate_and_localize(
    enriched: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
    rules: RuleSet = REWARD_RULES,
) -> DataFrame:
    """Evaluate the rules on the enriched referrals' UTC timestamps before converting those to local time."""
    return with_local_times(with_verdicts(enriched, rules)).select(*columns)


def build_report_rows(referrals: DataFrame, lookups: Tables) -> DataFrame:
    """Build report rows for the given referrals, without row numbers."""
    return _evaluate_and_localize(enrich_referrals(referrals, lookups))


def assign_report_numbers(referrals: DataFrame, start: int = 1) -> DataFrame:
    """Assign sequential row numbers ordered by ``referral_id``. Only that column is read and sorted."""
    numbered = number_rows(
        referrals.select("referral_id"),
        ["referral_id"],
        REPORT_NUMBER,
        start,
        in_order=False,
    )
    return numbered.rows.select("referral_id", REPORT_NUMBER)


def numbered_rows(
    referrals: DataFrame, lookups: Tables, numbers: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build unordered report rows with the given row numbers first and the referrals' ``passthrough_columns`` last."""
    enriched = enrich_referrals(referrals, lookups, [Lookup(numbers, "referral_id")])
    return _evaluate_and_localize(
        enriched, [REPORT_NUMBER, *REPORT_COLUMNS, *passthrough_columns]
    )


def build_report(tables: Tables, rules: RuleSet = REWARD_RULES) -> NumberedRows:
    """Build the full audit report from the seven source tables, sorted and numbered by ``referral_id``."""
    enriched = enrich_referrals(tables["user_referrals"], prepare_lookups(tables))
    return number_rows(
        enriched,
        ["referral_id"],
        REPORT_NUMBER,
        finish=partial(_evaluate_and_localize, rules=rules),
    )


def publish_report(report: NumberedRows, output_dir: str) -> DataFrame:
    """Write the report as ordered CSV part files to ``<output_dir>/audit_report`` and return its rows."""
    report_dir = f"{output_dir}/{REPORT_NAME}"
    write_csv(report.rows, report_dir)
    log.info("Wrote %d report rows to %s", report.total, report_dir)
    return report.rows


@job
def referral_surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys starting at 1, ordered by ``referral_id``."""
    return assign_report_numbers(load_table(spark, input_dir, "user_referrals"))


@job
def referral_audit_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every referral and publish the numbered 23-column report as CSV.

    Overwrites any existing report in ``<output_dir>/audit_report``. Each part file has a header, and
    file name order matches row number order.
    """
    return publish_report(
        build_report(load_tables(spark, input_dir, SOURCES)),
        output_dir or generate_unique_path(spark),
    )


@job
def report_csv_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver the audit report as the one file ``<output_dir>/audit_report.csv``.

    Returns the file's records, with the header as number 0. On a store that can't join files, such as an
    object store, the job fails before it reads anything.
    """
    path = resolve_output_path(spark, output_dir, REPORT_FILE)
    require_single_file_store(spark, path)
    report = build_report(load_tables(spark, input_dir, SOURCES))
    header = ",".join(report.rows.columns)
    records = to_csv_records(report.rows, REPORT_NUMBER)
    write_single_file(records.select("record_text"), header, path)
    log.info("Wrote %d report rows to %s", report.total, path)
    return create_literal_df(spark, [(0, header)], records.schema).unionByName(records)


def _compute_month_fingerprints(tables: Tables, numbers: DataFrame) -> dict[str, str]:
    """Compute a digest of the referral ids and row numbers in each report month."""
    member_lookup = prepare_lookups({"user_logs": tables["user_logs"]})
    enriched = enrich_referrals(
        tables["user_referrals"], member_lookup, [Lookup(numbers, "referral_id")]
    )
    digest = F.hex(F.bit_xor(F.xxhash64("referral_id", REPORT_NUMBER)))
    return dict(
        enriched.groupBy(month_label(local_time("referral_at"))).agg(digest).collect()
    )


def _build_monthly_report(
    tables: Tables, numbers: DataFrame, settled: Sequence[str]
) -> DataFrame:
    """Build report rows with ``report_month``, skipping referrals certain to be in completed (``settled``) months."""
    referrals = tables["user_referrals"]
    # The local date is only known after the member join, but is within one day of the UTC date.
    earliest_month, latest_month = (
        month_label(F.date_add(utc_date("referral_at"), days)) for days in (-1, 1)
    )
    pending_referrals = referrals.filter(
        ~(earliest_month.isin(settled) & latest_month.isin(settled))
    )
    report = numbered_rows(pending_referrals, prepare_lookups(tables), numbers)
    return report.withColumn("report_month", month_label(F.col("referral_at")))


@job
def report_monthly_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    redo: Sequence[str] = (),
) -> DataFrame:
    """Backfill the audit report partitioned by local month, resuming any earlier run, and return monthly totals.

    Writes to ``<output_dir>/audit_report_by_month``. Completed partitions are skipped unless listed
    in ``redo`` (e.g. 2025-03 or unknown), and only referrals in the remaining months are evaluated.
    If referrals were added, removed or moved since the last run, every partition whose referrals or row
    numbers changed is also rebuilt, so each referral and each row number always appears exactly once.
    """
    tables = load_tables(spark, input_dir, SOURCES)
    numbers = assign_report_numbers(tables["user_referrals"])
    path = resolve_output_path(spark, output_dir, f"{REPORT_NAME}_by_month")
    build = partial(_build_monthly_report, tables, numbers)
    report = backfill(
        spark,
        build,
        path,
        "report_month",
        _compute_month_fingerprints(tables, numbers),
        redo,
    )
    return report.groupBy("report_month").agg(
        F.count("*").alias("referrals"),
        F.count_if(is_invalid()).alias("invalid_referrals"),
        F.sum("num_reward_days").alias("reward_days"),
        F.min(REPORT_NUMBER).alias("min_details_id"),
        F.max(REPORT_NUMBER).alias("max_details_id"),
    )
