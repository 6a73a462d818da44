"""Column profiling for arbitrary tables, scanning each table once regardless of its column count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.functions.nulls import nullify_marker
from vouchguard.functions.parsing import TYPE_PATTERNS, parse_as
from vouchguard.functions.sqltext import literal
from vouchguard.functions.times import ntz_from_micros
from vouchguard.jvm import smallest_k_values
from vouchguard.operators.cells import (
    IS_NOT_NULL,
    SLOT_TYPES,
    Cells,
    format_cell,
    is_number_type,
    is_time_type,
    slot_sql,
)
from vouchguard.operators.cleaning import normalize_nulls
from vouchguard.operators.joins import lookup_join
from vouchguard.workspace import store

SAMPLE_SIZE = 3
SAMPLE_SEPARATOR = " | "

PROFILE_SCHEMA = (
    "column_name string, data_type string, distinct_value_count bigint, max_value string, min_value string, "
    "null_count bigint, null_percentage double, row_count bigint, sample_values string, table_name string"
)

_COLUMN_KEY = ["table_name", "column_name"]
_CELL_STRUCT = f"struct({', '.join(SLOT_TYPES)})"
_COUNT_COLUMNS = ["row_count", "filled_count", "distinct_value_count"]

# Summing 16 sketches over disjoint values, each with 3% error, gives an estimate with 0.75% error.
_SKETCHES_PER_COLUMN = 16
_SKETCH_ERROR = 0.03


def _to_normalized_cells(
    tables: Mapping[str, DataFrame], text_only: bool = False
) -> Cells:
    return Cells(
        {name: normalize_nulls(df, nan_is_null=True) for name, df in tables.items()},
        text_only,
    )


def _build_stat_aggregates(
    decimal_types: Mapping[int, str] | None = None,
) -> list[Column]:
    """Build the count, min and max aggregates over a column's value counts.

    ``decimal_types`` maps column index to type for decimal columns, whose min and max would lose precision as doubles.
    """

    def build_bound_sql(agg_name: str) -> str:
        decimal_exprs = [
            f"string({agg_name}(try_cast(text AS {type_name})) FILTER (WHERE column_no = {column_no}))"
            for column_no, type_name in (decimal_types or {}).items()
        ]
        text_sql = f"coalesce({', '.join([*decimal_exprs, 'string(NULL)'])})"
        return f"struct({agg_name}(whole) AS whole, {agg_name}(real) AS real, {text_sql} AS text)"

    return [
        F.expr("sum(cell_count) AS row_count"),
        F.expr(f"sum(cell_count) FILTER (WHERE {IS_NOT_NULL}) AS filled_count"),
        F.expr(f"count_if({IS_NOT_NULL}) AS distinct_value_count"),
        F.expr(f"{build_bound_sql('min')} AS lowest"),
        F.expr(f"{build_bound_sql('max')} AS highest"),
    ]


def _top_values_aggregate(top_n: int) -> Column:
    """Aggregate a column's value counts into ``top``, an array of its most frequent values; smaller values win ties."""
    sort_key = F.expr(
        f"struct(NOT {IS_NOT_NULL} AS is_null, -cell_count AS rarity, {_CELL_STRUCT} AS cell)"
    )
    return F.filter(
        smallest_k_values(sort_key, top_n), lambda value: ~value["is_null"]
    ).alias("top")


def _format_profile_rows(column_stats: DataFrame) -> DataFrame:
    data_type = F.col("data_type")
    has_range = (
        is_number_type(data_type) | is_time_type(data_type) | (data_type == "date")
    )
    display_cells = F.expr(
        "concat(array(lowest, highest), coalesce(top.cell, array()))"
    )
    formatted = F.col("texts")
    null_count = F.col("row_count") - F.col("filled_count")
    return (
        column_stats.fillna(0, _COUNT_COLUMNS)
        .withColumn(
            "texts",
            F.transform(display_cells, lambda cell: format_cell(cell, data_type)),
        )
        .select(
            "column_name",
            "data_type",
            "distinct_value_count",
            F.coalesce(F.when(has_range, formatted[1]), F.lit("")).alias("max_value"),
            F.coalesce(F.when(has_range, formatted[0]), F.lit("")).alias("min_value"),
            null_count.alias("null_count"),
            F.round(100 * null_count / F.greatest("row_count", F.lit(1)), 2).alias(
                "null_percentage"
            ),
            "row_count",
            F.array_join(F.slice(formatted, 3, SAMPLE_SIZE), SAMPLE_SEPARATOR).alias(
                "sample_values"
            ),
            "table_name",
        )
    )


def profile_tables(
    tables: Mapping[str, DataFrame], markers_are_null: bool = True
) -> DataFrame:
    """Return one row per column with its type, null count, exact distinct count, range and most frequent values.

    Null markers and NaN count as null. Disable ``markers_are_null`` for cleaned tables, where 'Null' is a real name.
    """
    cells = _to_normalized_cells(tables) if markers_are_null else Cells(tables)
    decimal_types = {
        i: dtype
        for i, (_, _, dtype) in enumerate(cells.columns)
        if dtype.startswith("decimal")
    }
    stats = (
        cells.value_counts()
        .groupBy("column_no")
        .agg(*_build_stat_aggregates(decimal_types), _top_values_aggregate(SAMPLE_SIZE))
    )
    return _format_profile_rows(
        cells.catalogue().join(F.broadcast(stats), "column_no", "left")
    )


def profile_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a machine-readable profile: exact counts, with min and max as numbers and timestamps."""
    cells = _to_normalized_cells(tables)
    stats = F.broadcast(
        cells.value_counts().groupBy("column_no").agg(*_build_stat_aggregates())
    )
    is_number = is_number_type(F.col("data_type"))
    is_time = is_time_type(F.col("data_type"))
    bounds = {"min": F.col("lowest"), "max": F.col("highest")}
    return (
        cells.catalogue()
        .join(stats, "column_no", "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            *_COLUMN_KEY,
            "row_count",
            F.expr("row_count - filled_count AS null_count"),
            "distinct_value_count",
            *(
                F.when(is_number, F.nvl(cell.real, cell.whole)).alias(f"{stat}_number")
                for stat, cell in bounds.items()
            ),
            *(
                F.when(is_time, ntz_from_micros(cell.whole)).alias(f"{stat}_time")
                for stat, cell in bounds.items()
            ),
        )
    )


def estimate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and null counts with a deterministic HyperLogLog++ estimate of the distinct count.

    Raw values are never shuffled. Each column's values are hashed into several small sketches, so that
    merging the partial sketches doesn't bottleneck on a single task.
    """
    cells = _to_normalized_cells(tables)
    value_hash = (
        f"if({IS_NOT_NULL}, xxhash64({', '.join(SLOT_TYPES)}), NULL) AS value_hash"
    )
    totals = (
        cells.rows()
        .selectExpr("column_no", value_hash)
        .groupBy("column_no", F.pmod("value_hash", F.lit(_SKETCHES_PER_COLUMN)))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value_hash")).alias("null_count"),
            F.approx_count_distinct("value_hash", _SKETCH_ERROR).alias(
                "distinct_estimate"
            ),
        )
        .groupBy("column_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "distinct_estimate")
            )
        )
    )
    return (
        cells.catalogue()
        .join(F.broadcast(totals), "column_no", "left")
        .fillna(0)
        .drop("column_no", "data_type")
    )


def top_text_values(
    tables: Mapping[str, DataFrame], top_n: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the most frequent values of each string column, with their share of its non-null values."""
    cells = _to_normalized_cells(tables, text_only=True)
    top_values = (
        cells.value_counts()
        .groupBy("column_no")
        .agg(*_build_stat_aggregates(), _top_values_aggregate(top_n))
    )
    ranked = top_values.selectExpr("*", "posexplode(top) AS (place, found)").selectExpr(
        "column_no",
        "place + 1 AS value_rank",
        "found.cell.text AS value",
        "-found.rarity AS value_count",
        "-found.rarity / filled_count AS share",
    )
    return cells.named(ranked)


def profile_untyped(fields: DataFrame, columns: DataFrame) -> DataFrame:
    """Infer each column's type from all of its values, and profile it like :func:`profile_tables`.

    ``fields`` has ``table_name``, ``column_name`` and ``text``; ``columns`` has the two names and the
    table's ``row_count``. The inferred type is the first that parses every non-empty value, including null
    markers, so a 'null' among numbers yields a string column. Each distinct string is parsed only once.
    """
    text_counts = store(
        fields.filter("text != ''")
        .groupBy(*_COLUMN_KEY, "text")
        .agg(F.count("*").alias("cell_count"))
    )
    candidates = [
        F.when(F.every(parse_as(F.col("text"), name).isNotNull()), name)
        for name in TYPE_PATTERNS
    ]
    types = store(
        text_counts.groupBy(*_COLUMN_KEY).agg(
            F.coalesce(*candidates, F.lit("string")).alias("data_type")
        )
    )

    def build_typed_slot_sql(slot: str) -> str:
        branches = {
            name: slot_sql(slot, f"try_cast(text AS {name})", name)
            for name in [*TYPE_PATTERNS, "string"]
        }
        return f"CASE data_type {' '.join(f'WHEN {literal(name)} THEN {sql}' for name, sql in branches.items())} END"

    typed = lookup_join(
        text_counts, types, _COLUMN_KEY, spread_by="text", how="inner"
    ).withColumn("text", nullify_marker("text"))
    slot_cols = (F.expr(build_typed_slot_sql(slot)).alias(slot) for slot in SLOT_TYPES)
    values = typed.select(*_COLUMN_KEY, "data_type", *slot_cols, "cell_count")
    # Re-aggregate only non-string columns, where different strings can parse to the same value.
    parsed_counts = (
        values.filter("data_type != 'string'")
        .groupBy(*values.columns[:-1])
        .agg(F.sum("cell_count"))
    )
    value_counts = values.filter("data_type = 'string'").union(parsed_counts)
    stats = value_counts.groupBy(*_COLUMN_KEY).agg(
        *_build_stat_aggregates(), _top_values_aggregate(SAMPLE_SIZE)
    )
    column_stats = columns.join(types, _COLUMN_KEY, "left").join(
        stats.drop("row_count"), _COLUMN_KEY, "left"
    )
    return _format_profile_rows(column_stats.fillna("string", ["data_type"]))
