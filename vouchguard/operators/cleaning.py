"""Column-wise cleaning, each step as one projection."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, NumericType, StringType

from vouchguard.functions.nulls import nullify_marker
from vouchguard.functions.sqltext import identifier

FillValue = str | bool | int | float

_FILLABLE_TYPES = {
    str: StringType,
    bool: BooleanType,
    int: NumericType,
    float: FractionalType,
}


def normalize_nulls(rows: DataFrame, nan_is_null: bool = False) -> DataFrame:
    """Turn null markers in text columns, and on request NaN in floating-point columns, into nulls."""
    cleaned = {}
    for name, type_name in rows.dtypes:
        if type_name == "string":
            cleaned[name] = nullify_marker(name)
        elif nan_is_null and type_name in ("float", "double"):
            cleaned[name] = F.expr(
                f"if(isnan({identifier(name)}), NULL, {identifier(name)})"
            )
    return rows.withColumns(cleaned)


def capitalise(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Start each word of the named columns in upper case and go on in lower case; spaces part words."""
    return rows.withColumns(
        {name: F.expr(f"initcap({identifier(name)})") for name in names}
    )


def fill_nulls(rows: DataFrame, placeholders: Mapping[str, FillValue]) -> DataFrame:
    """Replace nulls column by column. A placeholder of the wrong type is refused before any job runs."""
    for name, placeholder in placeholders.items():
        column_type = rows.schema[name].dataType
        if not isinstance(column_type, _FILLABLE_TYPES[type(placeholder)]):
            raise TypeError(
                f"{placeholder!r} can't fill {name}, which is {column_type.simpleString()}"
            )
    return rows.fillna(dict(placeholders)) if placeholders else rows
