"""Detect and normalize null markers: strings that represent missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier, literals

# Null markers used in the exports. Matching is case-sensitive and ignores surrounding spaces, but not tabs.
NULL_MARKERS = ("null", "NULL", "Null", "NaN", "nan", "")


def _is_marker_sql(col_name: str) -> str:
    # This check runs on every string column, and array_contains generates much less code than an IN list.
    return (
        f"array_contains(array({literals(NULL_MARKERS)}), trim({identifier(col_name)}))"
    )


def is_null_marker(col_name: str) -> Column:
    """Check whether a string column's value is a null marker. Null input returns null."""
    return F.expr(_is_marker_sql(col_name))


def nullify_marker(col_name: str) -> Column:
    """Replace null markers in a string column with null, leaving other values unchanged."""
    return F.expr(f"if({_is_marker_sql(col_name)}, NULL, {identifier(col_name)})")


def nullify_array_markers(col_name: str) -> Column:
    """Replace null markers in a string array column with null."""
    return F.expr(
        f"transform({identifier(col_name)}, text -> if({_is_marker_sql('text')}, NULL, text))"
    )
