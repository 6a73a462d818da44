"""Ingest raw reward log CSV files as they arrive in a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchguard.operators.joins import union_all
from vouchguard.plans.cleaning import is_grant
from vouchguard.registry import job
from vouchguard.sources.catalog import get_declared_schema
from vouchguard.sources.csv_lines import (
    extract_file_headers,
    parse_lines,
    select_typed_rows,
)
from vouchguard.sources.tables import BatchTable
from vouchguard.sources.text_lines import (
    FILE_COLUMNS,
    TEXT_OPTIONS,
    label_lines,
    number_lines,
    get_relative_path,
)
from vouchguard.streaming.runner import run_stream, create_stream_reader
from vouchguard.workspace import generate_unique_path, scratch

_SOURCE = "user_referral_logs"
_QUARANTINE_SCHEMA = "file_name string, line_id bigint, defect string, line_text string"


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    file_name: Column | None = None,
) -> DataFrame:
    """Ingest each new file under ``landing_dir`` exactly once, and return counts for every file ingested so far.

    Files must be complete when they appear. Valid, typed rows go to ``<output_dir>/landed_log/entries``
    and invalid lines to the sibling ``quarantine`` table. A file is identified by its path relative to
    ``landing_dir``, unless ``file_name`` derives another unique name from ``_metadata``.
    """
    job_dir = f"{output_dir}/landed_log"
    entries_table = BatchTable(
        spark,
        f"{job_dir}/entries",
        get_declared_schema(_SOURCE).add("file_name", "string"),
    )
    quarantine_table = BatchTable(
        spark, f"{job_dir}/quarantine", StructType.fromDDL(_QUARANTINE_SCHEMA)
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark) as materialize:
            lines_df = number_lines(batch_df, FILE_COLUMNS, materialize)
            parsed_df = materialize(
                parse_lines(
                    lines_df, [_SOURCE], extract_file_headers(lines_df, materialize)
                )
            )
            entries_table.commit(
                batch_id,
                select_typed_rows(
                    parsed_df.filter("defect IS NULL"), _SOURCE, "file_name"
                ),
            )
            quarantine_table.commit(batch_id, parsed_df.filter("defect IS NOT NULL"))

    text_df = create_stream_reader(spark).options(**TEXT_OPTIONS).text(landing_dir)
    file_name_col = (
        get_relative_path(spark, landing_dir) if file_name is None else file_name
    )
    run_stream(label_lines(text_df, _SOURCE, file_name_col), job_dir, ingest_batch)
    return (
        union_all([entries_table.read(), quarantine_table.read()])
        .groupBy("file_name")
        .agg(
            F.count("id").alias("loaded_rows"),
            F.count("defect").alias("rejected_lines"),
            F.count_if(is_grant()).alias("grants"),
            F.max("created_at").alias("last_created_at"),
        )
    )


@job
def stream_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each raw reward log file exactly once as it arrives in the input directory."""
    return ingest_landed_files(
        spark, input_dir, output_dir or generate_unique_path(spark)
    )
