"""Data dictionary delivered to business users alongside the audit report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.operators.profiling import profile_tables
from vouchguard.plans.report import REPORT_NAME, build_report
from vouchguard.registry import job
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.csv_files import write_summary_csv
from vouchguard.sources.loading import load_tables
from vouchguard.sources.tables import create_literal_df
from vouchguard.workspace import resolve_output_path, store

DICTIONARY_NAME = "data_dictionary"

# Description of each report column, in report order.
COLUMN_DESCRIPTIONS = {
    "referral_details_id": "The row's number, counted in the order of referral_id.",
    "referral_id": "The referral's key in the source system.",
    "referral_source": "How the referral was made.",
    "referral_source_category": "Online, Offline, the category of the referred lead, or Unknown.",
    "referral_at": "When the referral was made, on the clock of the referrer's club.",
    "referrer_id": "The member who made the referral.",
    "referrer_name": "The referrer's name in their first member record, or Unknown.",
    "referrer_phone_number": "The referrer's phone in their first member record, or Unknown.",
    "referrer_homeclub": "The referrer's club in their first member record, or Unknown.",
    "referee_id": "The referred lead. It means nothing unless the source is Lead.",
    "referee_name": "The referred person's name, or Unknown.",
    "referee_phone": "The referred person's phone.",
    "referral_status": "Mostly Berhasil (successful), Menunggu (waiting) or Tidak Berhasil (failed).",
    "num_reward_days": "The free days of the promised reward; 0 without one.",
    "transaction_id": "The payment that the referral names, whether or not it was found.",
    "transaction_status": "The payment's status, or No Transaction.",
    "transaction_at": "When the payment was made, on the clock of its place; empty if that place has no known zone.",
    "transaction_location": "The club at which the payment was made, or Unknown.",
    "transaction_type": "The kind of payment, or No Transaction. Only New earns a reward.",
    "updated_at": "When the referral last changed, on the clock of the referrer's club.",
    "reward_granted_at": "When the reward was last granted, if ever, on the clock of the referrer's club.",
    "is_business_logic_valid": "True if the reward was earned and granted, or if none is due and none was promised.",
    "fraud_reason": "The first rule that an invalid referral breaks; empty for a valid one.",
}

# The dictionary is shared more widely than the report, so sample values are redacted for these columns.
PII_COLUMNS = (
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referee_id",
    "referee_name",
    "referee_phone",
)


@job
def report_data_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each audit report column's description, with its current null rate, range and most common values.

    Writes to ``<output_dir>/data_dictionary/data_dictionary.csv``.
    """
    report = build_report(load_tables(spark, input_dir, SOURCES)).rows
    entries = (
        (position, name, COLUMN_DESCRIPTIONS[name])
        for position, name in enumerate(report.columns, start=1)
    )
    descriptions = create_literal_df(
        spark, entries, "position int, column_name string, meaning string"
    )
    redacted_samples = F.when(F.col("column_name").isin(*PII_COLUMNS), "").otherwise(
        F.col("sample_values")
    )
    data_dictionary = store(
        profile_tables({REPORT_NAME: report}, markers_are_null=False)
        .join(F.broadcast(descriptions), "column_name")
        .select(
            "position",
            "column_name",
            "meaning",
            "data_type",
            "null_percentage",
            "distinct_value_count",
            "min_value",
            "max_value",
            redacted_samples.alias("sample_values"),
        )
    )
    write_summary_csv(
        data_dictionary,
        resolve_output_path(spark, output_dir, DICTIONARY_NAME),
        DICTIONARY_NAME,
        ["position"],
    )
    return data_dictionary
