"""Lossless readers and writers for CSV files with headers."""

import posixpath
import shutil
from collections.abc import Mapping, Sequence
from itertools import accumulate
from pathlib import Path

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vouchguard.functions.rendering import (
    boolean_text,
    format_timestamp_ntz,
    format_csv_record,
)
from vouchguard.functions.sqltext import identifier
from vouchguard.jvm import parse_csv_records, split_bytes
from vouchguard.sources.csv_records import read_csv_records, has_odd_quotes
from vouchguard.sources.files import FileStore
from vouchguard.sources.tables import create_literal_df

# Quotes in quoted fields are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class UnsupportedStorageError(OSError):
    """Raised when the output file system does not support a required operation."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, inferring types unless ``schema`` is given.

    By default each line is one row regardless of its line ending, so a malformed line affects no others.
    With ``line_breaks``, quoted fields may span lines and an unclosed quote raises an error instead.
    Large files are read in parallel in both modes.

    Declared columns are matched by name, and are null if missing from the header. A field that can't be
    parsed as its type becomes null and the row is kept. A mismatched header fails the read; use
    :mod:`vouchguard.sources.csv_lines` for files with schema drift.
    """
    header = _create_reader(spark).csv(path).columns
    reader = _create_reader(spark).option("inferSchema", True)
    if schema is not None:
        fields = [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
        reader = reader.schema(StructType(fields))
    if (
        line_breaks
        and not spark.read.text(path).filter(has_odd_quotes("value")).isEmpty()
    ):
        reader = reader.option("header", False)
        records = read_csv_records(spark, path)
        if schema is None:
            # Spark infers the column count from the first record. Prepend a placeholder, as a real one may be truncated.
            placeholder = create_literal_df(
                spark, [[",".join(['""'] * len(header))]], records.schema
            )
            reader = reader.schema(
                parse_csv_records(reader, placeholder.union(records)).schema
            )
        df = parse_csv_records(reader, records).toDF(*header)
    else:
        df = reader.csv(path)
    return df if schema is None else df.to(schema)


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back this module's single-task CSV files as string columns, using one task per file."""
    return _create_reader(spark).csv(path, multiLine=True, lineSep="\n")


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, mode="PERMISSIVE", enforceSchema=False)


def _format_for_csv(df: DataFrame) -> DataFrame:
    formatters = {
        "boolean": boolean_text,
        "timestamp_ntz": lambda ts: format_timestamp_ntz(ts, digits_per_step=3),
    }
    return df.withColumns(
        {
            name: formatters[type_name](F.col(identifier(name)))
            for name, type_name in df.dtypes
            if type_name in formatters
        }
    )


def _create_writer(df: DataFrame) -> DataFrameWriter:
    options = {
        **_CSV_OPTIONS,
        "timestampFormat": _TIMESTAMP_FORMAT,
        "emptyValue": "",
        "partitionOverwriteMode": "static",
    }
    return _format_for_csv(df).write.mode("overwrite").options(**options)


def _list_part_files(file_store: FileStore, directory: str) -> dict[str, int]:
    part_sizes = {
        name: size
        for name, size in file_store.listing(directory).items()
        if name.startswith("part-")
    }
    return {
        name: part_sizes[name]
        for name in sorted(part_sizes, key=lambda name: (int(name.split("-")[1]), name))
    }


def write_csv(df: DataFrame, directory: str) -> None:
    """Overwrite a directory with one CSV file per partition. File names follow row order."""
    _create_writer(df).csv(directory)


def _rename_single_part(
    file_store: FileStore, directory: str, target_path: str
) -> None:
    (part_name,) = _list_part_files(file_store, directory)
    file_store.rename(f"{directory}/{part_name}", target_path)


def write_summary_csv(
    df: DataFrame, directory: str, name: str, order_by: Sequence[str]
) -> None:
    """Overwrite a directory with a single ``<name>.csv`` holding a small summary, such as one row per column."""
    _create_writer(df.repartition(1).sortWithinPartitions(*order_by)).option(
        "maxRecordsPerFile", 0
    ).csv(directory)
    _rename_single_part(
        FileStore(df.sparkSession, directory), directory, f"{directory}/{name}.csv"
    )


def add_summary_csvs(
    df: DataFrame, directory: str, name: Column, order_by: Sequence[str]
) -> None:
    """Add small summaries to a directory in one job, each as ``<name>.csv``. Names must have no special characters."""
    file_store = FileStore(df.sparkSession, directory)
    sorted_df = (
        df.withColumn("file", name)
        .repartition("file")
        .sortWithinPartitions("file", *order_by)
    )
    with file_store.working_folder(directory) as staging_dir:
        _create_writer(sorted_df).option("maxRecordsPerFile", 0).partitionBy(
            "file"
        ).csv(staging_dir)
        for entry in file_store.listing(staging_dir):
            if entry.startswith("file="):
                _rename_single_part(
                    file_store,
                    f"{staging_dir}/{entry}",
                    f"{directory}/{entry.removeprefix('file=')}.csv",
                )


def to_csv_records(df: DataFrame, position_col: str) -> DataFrame:
    """Serialise each row to CSV as ``record_text``, with the value of ``position_col`` as ``record_no``."""
    string_casts = [
        f"CAST({name} AS STRING) AS {name}" for name in map(identifier, df.columns)
    ]
    fields = _format_for_csv(df).selectExpr(
        f"{identifier(position_col)} AS _position", *string_casts
    )
    return fields.select(
        F.col("_position").alias("record_no"),
        format_csv_record(df.columns).alias("record_text"),
    )


def require_single_file_store(spark: SparkSession, path: str) -> None:
    """Raise unless the path's file system supports :func:`write_single_file`. Call this before expensive work."""
    file_store = FileStore(spark, path)
    if not (file_store.mounted_path(path) or file_store.can_concatenate(path)):
        raise UnsupportedStorageError(
            f"The store of {path} can't join parts into one file. Write to HDFS or to a disk that all "
            "machines mount, or publish ordered parts instead."
        )


def write_single_file(records: DataFrame, header: str, path: str) -> None:
    """Write a header and a text column to a single file, in order, without coalescing to one partition.

    Part files are written in parallel. On a shared mount, tasks then copy each part to its offset in
    the output file; any other file system must support native concatenation, as HDFS does. An existing
    file is replaced only once the new one is complete.
    """
    spark = records.sparkSession
    require_single_file_store(spark, path)
    file_store = FileStore(spark, path)
    text = F.col(identifier(records.columns[0]))
    text_with_header = F.when(
        F.monotonically_increasing_id() == 0, F.concat(F.lit(header + "\n"), text)
    ).otherwise(text)
    with file_store.working_folder(posixpath.dirname(path) or ".") as staging_dir:
        records.select(text_with_header).write.text(
            staging_dir, compression="none", lineSep="\n"
        )
        part_sizes = {
            name: size
            for name, size in _list_part_files(file_store, staging_dir).items()
            if size
        }
        if not any(name.startswith("part-00000-") for name in part_sizes):
            # The first partition is empty, so write the header as a separate part.
            file_store.write(f"{staging_dir}/header", header + "\n")
            part_sizes = {"header": len(header.encode()) + 1, **part_sizes}
        file_store.publish(
            _concat_parts(spark, file_store, staging_dir, part_sizes), path
        )


def _concat_parts(
    spark: SparkSession,
    file_store: FileStore,
    directory: str,
    part_sizes: Mapping[str, int],
) -> str:
    """Concatenate the given part files in order and return the path of the result."""
    first_part, *remaining_parts = part_sizes
    if mounted_dir := file_store.mounted_path(directory):
        # Extend the first part in place. Rename it outside Hadoop, which would also move its checksum file.
        Path(mounted_dir, first_part).rename(f"{mounted_dir}/whole")
        offsets = accumulate(part_sizes.values())
        part_offsets = [
            (f"{mounted_dir}/{name}", next(offsets)) for name in remaining_parts
        ]
        _copy_parts_to_offsets(
            spark,
            f"{mounted_dir}/whole",
            part_offsets,
            tasks=sum(part_sizes.values()) // split_bytes(spark) + 1,
        )
    elif remaining_parts:
        file_store.concatenate(
            f"{directory}/whole", [f"{directory}/{name}" for name in part_sizes]
        )
    else:
        return f"{directory}/{first_part}"
    return f"{directory}/whole"


def _copy_parts_to_offsets(
    spark: SparkSession,
    target_path: str,
    part_offsets: Sequence[tuple[str, int]],
    tasks: int,
) -> None:
    """Copy part files to their offsets in the target file in parallel. Task retries are idempotent."""

    def copy_part(part_with_offset: tuple[str, int]) -> None:
        part_path, offset = part_with_offset
        with open(part_path, "rb") as source_file, open(
            target_path, "r+b"
        ) as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file)

    if part_offsets:
        spark.sparkContext.parallelize(
            part_offsets, min(tasks, len(part_offsets))
        ).foreach(copy_part)
