"""Read multiline CSV records in parallel, without assigning a whole file to one task.

Only a line with an odd number of quotes can open or close a multiline field. These few boundary lines
are paired in file order, and each pair delimits one record. Every other line is a single-line record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.parsing import CLOSES_QUOTE, OPENS_QUOTE
from vouchguard.operators.joins import lookup_join
from vouchguard.operators.scans import next_row, running_count, scan
from vouchguard.sources.text_lines import (
    LINE_COLUMNS,
    TEXT_OPTIONS,
    label_lines,
    number_lines,
    strip_carriage_return,
)
from vouchguard.workspace import store


class MalformedFileError(ValueError):
    """Raised when a file's record boundaries or columns cannot be determined."""


def has_odd_quotes(line_col: str) -> str:
    """Return a SQL predicate matching lines with an odd number of double quotes."""
    return f"""(octet_length({line_col}) - octet_length(replace({line_col}, '"'))) % 2 = 1"""


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each record after the files' shared header. LF and CRLF line endings may be mixed.

    An unclosed quote would consume the following records, so it raises an error with the line number.
    """
    text_df = spark.read.options(**TEXT_OPTIONS).text(path)
    (header,) = text_df.select(strip_carriage_return("value")).first()
    lines = number_lines(
        label_lines(text_df, "", F.col("_metadata.file_path"), keep_returns=True),
        ["file_name"],
    )
    has_unbalanced_quotes = F.expr(has_odd_quotes("line_text"))
    is_header_mismatch = (F.col("line_id") == 1) & (
        strip_carriage_return("line_text") != header
    )
    boundary_lines = store(lines.filter(has_unbalanced_quotes | is_header_mismatch))
    paired_lines = scan(
        boundary_lines,
        ["file_name"],
        ["line_id"],
        turn=running_count(),
        closing=next_row("line_id", "line_text"),
    )
    is_well_formed = (
        F.col("line_text").rlike(OPENS_QUOTE)
        & F.col("closing.line_text").rlike(CLOSES_QUOTE)
        & ~is_header_mismatch
    )
    multiline_spans = paired_lines.filter("turn % 2 = 1").withColumn(
        "is_sound", is_well_formed
    )
    if (
        malformed_line := multiline_spans.filter("is_sound IS NOT TRUE")
        .orderBy("file_name", "line_id")
        .first()
    ):
        reason = (
            "is not the header of the other files"
            if malformed_line.line_id == 1
            else "has a quote that is not closed"
        )
        raise MalformedFileError(
            f"Line {malformed_line.line_id} of {malformed_line.file_name} {reason}"
        )

    span_line_ids = F.explode(F.sequence("line_id", "closing.line_id"))
    line_to_record = store(
        multiline_spans.select(span_line_ids, *LINE_COLUMNS[1:], "line_id").toDF(
            *LINE_COLUMNS, "record_id"
        )
    )
    with_record_ids = lookup_join(
        lines, line_to_record, LINE_COLUMNS, spread_by="line_id"
    )
    multiline_records = (
        with_record_ids.filter("record_id IS NOT NULL")
        .groupBy("file_name", "record_id")
        .agg(
            F.expr(
                r"array_join(array_sort(collect_list(struct(line_id, line_text))).line_text, '\n') AS line_text"
            )
        )
    )
    records = (
        with_record_ids.filter("record_id IS NULL AND line_id > 1")
        .select("line_text")
        .union(multiline_records.select("line_text"))
    )
    return records.select(strip_carriage_return("line_text").alias("value"))
