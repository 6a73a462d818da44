"""Unpivot multiple tables into one long-format table, so that all columns share one scan and one shuffle.

Each cell value is stored in one of three typed slots: ``whole`` for integers, booleans, dates and timestamps,
``real`` for floating-point numbers and ``text`` for everything else. Within a column, the slots preserve
the equality and sort order of the original values. Formatting is deferred until results are displayed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.functions.rendering import (
    boolean_text,
    format_timestamp_ntz,
    format_double,
)
from vouchguard.functions.sqltext import identifier
from vouchguard.functions.times import EPOCH_SQL, MICROSECOND_SQL, ntz_from_micros
from vouchguard.operators.joins import union_all
from vouchguard.sources.tables import create_literal_df

SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
IS_NOT_NULL = "(whole IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL)"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")
_TIME_TYPES = ("timestamp", "timestamp_ntz")

_ENCODINGS = {
    **dict.fromkeys([*_INTEGER_TYPES, "boolean"], {"whole": "{}"}),
    **dict.fromkeys(_FLOAT_TYPES, {"real": "{}"}),
    "decimal": {"real": "{}", "text": "{}"},
    "date": {"whole": "unix_date({})"},
    "timestamp": {"whole": "unix_micros({})"},
    "timestamp_ntz": {"whole": f"({{}} - {EPOCH_SQL}) DIV {MICROSECOND_SQL}"},
    "binary": {"text": "hex({})"},
}


def slot_sql(slot: str, value_sql: str, type_name: str) -> str:
    """Return the SQL expression that encodes a value of the given type into ``slot``."""
    encoding = _ENCODINGS.get(type_name.partition("(")[0], {"text": "{}"})
    return f"CAST({encoding.get(slot, 'NULL').format(value_sql)} AS {SLOT_TYPES[slot]})"


def is_number_type(data_type: Column) -> Column:
    """Return whether ``data_type`` names a numeric type."""
    return data_type.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | data_type.startswith(
        "decimal"
    )


def is_time_type(data_type: Column) -> Column:
    """Return whether ``data_type`` is ``timestamp`` or ``timestamp_ntz``."""
    return data_type.isin(*_TIME_TYPES)


def format_cell(cell: Column, data_type: Column) -> Column:
    """Decode a struct of the three slots and format its value as a string. Timestamps are rendered in UTC."""
    int_value = cell["whole"]
    return (
        F.when(
            is_time_type(data_type),
            format_timestamp_ntz(ntz_from_micros(int_value), digits_per_step=6),
        )
        .when(
            data_type == "date",
            F.date_from_unix_date(int_value.try_cast("int")).cast("string"),
        )
        .when(data_type == "boolean", boolean_text(int_value == 1))
        .otherwise(
            F.coalesce(
                cell["text"], int_value.cast("string"), format_double(cell["real"])
            )
        )
    )


class Cells:
    """Long-format view of the given tables, optionally limited to string columns. Columns are keyed by ``column_no``."""

    def __init__(
        self, tables: Mapping[str, DataFrame], text_only: bool = False
    ) -> None:
        self._tables = tables
        self.columns = [
            (table, name, type_name)
            for table, df in tables.items()
            for name, type_name in df.dtypes
            if type_name == "string" or not text_only
        ]

    def rows(self, **labels: Column) -> DataFrame:
        """Return one row per cell, including nulls, with any ``labels``, ``column_no`` and the three slots."""
        cells_by_table: dict[str, list[str]] = {}
        for column_no, (table, name, type_name) in enumerate(self.columns):
            slot_exprs = (
                slot_sql(slot, identifier(name), type_name) for slot in SLOT_TYPES
            )
            cells_by_table.setdefault(table, []).append(
                f"{column_no}, {', '.join(slot_exprs)}"
            )
        aliases = ", ".join(["column_no", *SLOT_TYPES])
        label_cols = [label.alias(name) for name, label in labels.items()]
        return union_all(
            self._tables[table].select(
                *label_cols,
                F.expr(f"stack({len(cells)}, {', '.join(cells)}) AS ({aliases})"),
            )
            for table, cells in cells_by_table.items()
        )

    def value_counts(self) -> DataFrame:
        """Return the ``cell_count`` of each distinct value per column, including null."""
        return (
            self.rows()
            .groupBy("column_no", *SLOT_TYPES)
            .agg(F.count("*").alias("cell_count"))
        )

    def catalogue(self) -> DataFrame:
        """Return one metadata row per column: ``column_no``, ``table_name``, ``column_name`` and ``data_type``."""
        spark = next(iter(self._tables.values())).sparkSession
        metadata = (
            (column_no, *column) for column_no, column in enumerate(self.columns)
        )
        return create_literal_df(
            spark,
            metadata,
            "column_no int, table_name string, column_name string, data_type string",
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``column_no`` with ``table_name`` and ``column_name``."""
        other_cols = [name for name in df.columns if name != "column_no"]
        return df.join(F.broadcast(self.catalogue()), "column_no").select(
            "table_name", "column_name", *other_cols
        )
