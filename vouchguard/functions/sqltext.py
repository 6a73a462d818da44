"""Quote identifiers and literals for Spark SQL expressions.

Helpers applied to every column of a table build SQL strings, which take a single JVM call,
whereas the Column API needs several calls per expression node.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for use in ``IN`` or ``array``."""
    return ", ".join(map(literal, values))
