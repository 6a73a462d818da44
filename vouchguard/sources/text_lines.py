"""Read text files as a table of numbered lines, with parallelism that scales with file size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.operators.joins import lookup_join
from vouchguard.operators.scans import running_sum, scan
from vouchguard.operators.skew import reusable
from vouchguard.sources.files import FileStore
from vouchguard.workspace import Materializer, store

FILE_COLUMNS = ["source_table", "file_name"]
LINE_COLUMNS = ["line_id", *FILE_COLUMNS]

# Split on line feeds only; a carriage return in the middle of a line is part of a value.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def get_relative_path(spark: SparkSession, base_dir: str) -> Column:
    """Return each row's source file path relative to the ancestor directory ``base_dir``."""
    prefix_pattern = (
        rf"\A[^:]+:(//[^/]*)?/([^/]+/){{{FileStore(spark, base_dir).depth(base_dir)}}}"
    )
    # The path is a URI, where "+" is literal. Escape it so that it isn't decoded as a space.
    return F.url_decode(
        F.replace(
            F.regexp_replace("_metadata.file_path", prefix_pattern, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


def label_lines(
    text_df: DataFrame, source_table: str, file_name: Column, keep_returns: bool = False
) -> DataFrame:
    """Add the source metadata that :func:`number_lines` needs to batch or streaming text reader output."""
    return text_df.select(
        F.lit(source_table).alias("source_table"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        (F.col("value") if keep_returns else strip_carriage_return("value")).alias(
            "line_text"
        ),
    )


def number_lines(
    lines_df: DataFrame, within: Sequence[str], materialize: Materializer = store
) -> DataFrame:
    """Assign a 1-based ``line_id`` within each file or source. The input must still be in read order.

    Each task reads a file block sequentially, so a line's number is its position in the block plus
    the line count of all preceding blocks. This avoids sorting the lines themselves.
    """
    indexed_df = materialize(
        lines_df.withColumn("place", F.monotonically_increasing_id())
    )
    block_key = [*FILE_COLUMNS, "block_start"]
    blocks_df = indexed_df.groupBy(*block_key).agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )
    order_by = [name for name in block_key if name not in within]
    cumulative_df = scan(
        reusable(blocks_df, materialize),
        within,
        order_by,
        through=running_sum(F.col("lines")),
    )
    offsets_df = cumulative_df.select(
        *block_key, F.expr("through - lines + 1 - first_place AS shift")
    )
    joined_df = lookup_join(indexed_df, offsets_df, block_key, spread_by="place")
    return joined_df.select(
        F.expr("place + shift AS line_id"), *FILE_COLUMNS, "line_text"
    )
