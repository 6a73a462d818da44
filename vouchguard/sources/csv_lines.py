"""Read raw CSV files as a table of lines, for exports with schema drift or malformed lines.

Each line has ``source_table``, ``file_name``, ``line_text`` and a ``line_id`` that increases within its file.
Records never span lines. A file's header is its first non-null, non-empty line. Headers are found by
an aggregation and joined back to the lines, so a single file can be parsed in parallel.
"""

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.nulls import nullify_array_markers
from vouchguard.functions.parsing import parse_as, split_csv
from vouchguard.functions.sqltext import literal
from vouchguard.operators.joins import lookup_join, union_all
from vouchguard.sources.catalog import SOURCES, get_declared_schema
from vouchguard.sources.files import FileStore
from vouchguard.sources.loading import MissingSourceError
from vouchguard.sources.text_lines import (
    FILE_COLUMNS,
    LINE_COLUMNS,
    TEXT_OPTIONS,
    label_lines,
    number_lines,
    get_relative_path,
)
from vouchguard.workspace import Materializer, store

# Line-level defect types, in order of precedence.
FIELD_COUNT = "field_count"
DEFECT_BAD_VALUE = "bad_value"
DEFECT_MISSING_KEY = "missing_key"

# Matches a file or directory named after its source, including Spark's source_table=<source> partition directories.
_SOURCE_NAME_PATTERN = re.compile(r"(\w+)(?:-.*)?\.csv|(?:source_table=)?(\w+)")


def read_export_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read lines from ``export_lines.parquet``, or else from ``<source>.csv``, ``<source>-*.csv`` and ``<source>/**``."""
    file_store = FileStore(spark, directory)
    if file_store.exists(parquet_path := f"{directory}/export_lines.parquet"):
        return spark.read.schema(get_declared_schema("export_lines")).parquet(
            parquet_path
        )
    paths_by_source: dict[str, list[str]] = {}
    for name in file_store.listing(directory):
        if (match := _SOURCE_NAME_PATTERN.fullmatch(name)) and (
            source := match[1] or match[2]
        ) in SOURCES:
            paths_by_source.setdefault(source, []).append(f"{directory}/{name}")
    if not paths_by_source:
        raise MissingSourceError(["export_lines"], directory)
    reader = spark.read.options(**TEXT_OPTIONS)
    file_name = get_relative_path(spark, directory)
    source_dfs = (
        label_lines(reader.text(paths), source, file_name)
        for source, paths in paths_by_source.items()
    )
    return number_lines(union_all(source_dfs), within=["source_table"])


def extract_file_headers(lines: DataFrame, keep: Materializer = store) -> DataFrame:
    """Materialise one row per file: ``header_line_id``, ``header`` names (empty for a blank file) and ``data_lines``.

    Header line IDs are aggregated first and joined back for the text, as aggregating strings would sort all lines.
    """
    non_empty_line_id = "if(line_text != '', line_id, NULL)"
    aggregates = F.expr(f"min({non_empty_line_id}) AS line_id"), F.expr(
        f"greatest(count({non_empty_line_id}) - 1, 0) AS data_lines"
    )
    file_stats = keep(lines.groupBy(*FILE_COLUMNS).agg(*aggregates))
    header_lines = lookup_join(
        lines, file_stats, LINE_COLUMNS, spread_by="line_id", how="inner"
    )
    all_files = union_all([header_lines, file_stats.filter("line_id IS NULL")])
    header = F.coalesce(split_csv(F.col("line_text")), F.array()).alias("header")
    return keep(
        all_files.select(
            *FILE_COLUMNS,
            F.col("line_id").alias("header_line_id"),
            header,
            "data_lines",
        )
    )


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header, with their ``fields`` and their file's header row.

    Pass materialised headers so that Spark knows their size and can broadcast them instead of moving the lines.
    """
    with_headers = lookup_join(
        lines.filter("line_text != ''"),
        headers,
        FILE_COLUMNS,
        spread_by="line_id",
        how="inner",
    )
    # Make the array non-nullable, or Spark would split each line again just for the null check.
    fields = F.coalesce(split_csv(F.col("line_text")), F.array())
    return with_headers.filter("line_id > header_line_id").withColumn("fields", fields)


def explode_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per data line and header name, with ``source_table``, ``column_name`` and the field's ``text``."""
    first_positions_sql = "transform(array_distinct(header), name -> struct(name, array_position(header, name) - 1 AS place))"
    with_positions = data_lines(
        lines, headers.withColumn("header", F.expr(first_positions_sql))
    )
    return with_positions.select(
        "source_table", "fields", F.inline("header")
    ).selectExpr(
        "source_table", "name AS column_name", "get(fields, CAST(place AS INT)) AS text"
    )


def _get_slot_columns(source: str) -> dict[str, str]:
    """Map slot names to a source's column names; for example, ``timestamp_2`` is its second timestamp column."""
    type_counts: Counter[str] = Counter()
    columns = {}
    for name, type_name in SOURCES[source].items():
        type_counts[type_name] += 1
        columns[f"{type_name}_{type_counts[type_name]}"] = name
    return columns


def _case_by_source(sql_by_source: Mapping[str, str]) -> Column:
    branches = " ".join(
        f"WHEN {literal(source)} THEN {sql}" for source, sql in sql_by_source.items()
    )
    return F.expr(f"CASE source_table {branches} END")


def _build_file_layouts(
    headers: DataFrame, sources: Collection[str], slots: Sequence[str]
) -> DataFrame:
    """Return each file's header column count (``width``) and the field index for each slot (``places``)."""

    def build_column_names_sql(source: str) -> str:
        columns = _get_slot_columns(source)
        return f"array({', '.join(literal(columns[slot]) if slot in columns else 'NULL' for slot in slots)})"

    column_names = _case_by_source(
        {source: build_column_names_sql(source) for source in sources}
    )
    field_indices = F.transform(
        column_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    return headers.select(
        *FILE_COLUMNS,
        "header_line_id",
        F.size("header").alias("width"),
        field_indices.alias("places"),
    )


def parse_lines(
    lines: DataFrame, sources: Collection[str], headers: DataFrame | None = None
) -> DataFrame:
    """Parse the data lines of the given sources in one pass, matching fields to columns by header name.

    Adds ``key`` (the parsed key cast to string), ``defect`` (null if there is none) and the parsed values,
    which :func:`select_typed_rows` extracts. Null markers, missing fields and unparseable fields become
    null. Pass ``headers`` if they have already been extracted.

    Values are stored in typed slot columns shared by all sources. With separate columns per source,
    Spark's generated code would be too large for the JVM to JIT-compile, and several times slower.
    """
    lines = lines.filter(F.col("source_table").isin(*sources))
    slot_types = {
        slot: SOURCES[source][name]
        for source in sources
        for slot, name in _get_slot_columns(source).items()
    }
    layouts = _build_file_layouts(
        extract_file_headers(lines) if headers is None else headers,
        sources,
        list(slot_types),
    )
    raw_columns = {
        f"{slot}_text": F.expr(f"get(fields, get(places, {index}))")
        for index, slot in enumerate(slot_types)
    }
    typed_columns = {
        slot: parse_as(F.col(f"{slot}_text"), type_name)
        for slot, type_name in slot_types.items()
    }
    # A source's primary key is its first column.
    key = _case_by_source(
        {
            source: f"CAST({next(iter(_get_slot_columns(source)))} AS STRING)"
            for source in sources
        }
    )
    has_parse_error = " OR ".join(
        f"({slot}_text IS NOT NULL AND {slot} IS NULL)"
        for slot, type_name in slot_types.items()
        if type_name != "string"
    )
    defect = (
        F.when(F.size("fields") != F.col("width"), FIELD_COUNT)
        .when(F.expr(has_parse_error), DEFECT_BAD_VALUE)
        .when(F.isnull("key"), DEFECT_MISSING_KEY)
    )
    return (
        data_lines(lines, layouts)
        .withColumn("fields", nullify_array_markers("fields"))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("key", key)
        .select(*LINE_COLUMNS, "line_text", *slot_types, "key", defect.alias("defect"))
    )


def select_typed_rows(
    parsed_lines: DataFrame, source: str, *extra_columns: Column | str
) -> DataFrame:
    """Select one source's parsed lines with its declared columns, followed by ``extra_columns``."""
    declared_columns = [
        F.col(slot).alias(name) for slot, name in _get_slot_columns(source).items()
    ]
    return parsed_lines.filter(F.col("source_table") == source).select(
        *declared_columns, *extra_columns
    )
