"""Profile null markers and value formats in every string column. Only the counts are shuffled."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchguard.functions.nulls import is_null_marker
from vouchguard.operators.cells import Cells

_NULL_LIKE_PATTERN = r"\A[ \t\r\n]*+(?i:null|nan)[ \t\r\n]*+\z"

# The first matching pattern determines the format. Values that match none are classified as "plain".
_FORMAT_PATTERNS = {
    "hash": r"\A[0-9a-f]{32}\z",
    "digits": r"\A[0-9]++\z",
    "padded": r"\A | \z",
    "control": r"[\x00-\x1f]",
    "non_ascii": r"[^\x00-\x7f]",
}


def profile_null_markers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each representation of null in raw string columns, including near misses treated as real values."""
    cells = Cells(tables, text_only=True)
    text = F.col("text")
    null_category = (
        F.when(text.isNull(), "real_null")
        .when(F.trim(text) == "", "blank")
        .when(is_null_marker("text"), F.concat(F.lit("marker:"), F.trim(text)))
        .when(text.rlike(_NULL_LIKE_PATTERN), "near_miss")
    )
    classified = (
        cells.rows()
        .select("column_no", null_category.alias("spelling"))
        .filter("spelling IS NOT NULL")
    )
    return cells.named(
        classified.groupBy("column_no", "spelling").agg(
            F.count("*").alias("cell_count")
        )
    )


def profile_string_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-missing values of raw string columns by format, with length statistics in code points."""
    cells = Cells(tables, text_only=True)
    format_exprs = (
        F.when(F.col("text").rlike(pattern), name)
        for name, pattern in _FORMAT_PATTERNS.items()
    )
    with_length = (
        cells.rows()
        .filter(~is_null_marker("text"))
        .withColumn("length", F.length("text"))
    )
    return cells.named(
        with_length.groupBy(
            "column_no", F.coalesce(*format_exprs, F.lit("plain")).alias("text_format")
        ).agg(
            F.count("*").alias("cell_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            F.avg("length").alias("mean_length"),
        )
    )
