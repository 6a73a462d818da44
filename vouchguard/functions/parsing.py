"""Parse raw strings into typed values. Unparseable values become null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = "[+-]?[0-9]+"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Regex for each type's export format, ordered by type inference precedence.
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    "date": _DATE,
    "timestamp": _DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z",
    "boolean": "(?i:true|false)",
}

# Accepted boolean values for manually entered flags.
_TRUE_VALUES = ("t", "true", "y", "yes", "1")
_FALSE_VALUES = ("f", "false", "n", "no", "0")
_ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Match one field and its trailing comma. Possessive quantifiers prevent stack overflows on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Match a line that ends in an unterminated quoted field, and a line that starts with the rest of such a field.
_QUOTED = '(?:[^"]++|"")*+'
_VALID_FIELD = f'(?:"{_QUOTED}"|[^,"][^,]*+|)'
OPENS_QUOTE = rf'\A(?:{_VALID_FIELD},)*+"{_QUOTED}\z'
CLOSES_QUOTE = rf'\A{_QUOTED}"(?:,{_VALID_FIELD})*+\r?\z'


def parse_as(text: Column, type_name: str) -> Column:
    """Cast a string only if it matches the type's strict format; a plain cast would accept '2025' as a date."""
    if type_name == "string":
        return text
    return F.when(
        text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def parse_id(text: Column | str) -> Column:
    """Parse a string key as a bigint, allowing surrounding spaces and leading zeros."""
    return parse_as(F.trim(text), "bigint")


def parse_flag(text: Column | str) -> Column:
    """Parse common true/false strings as a boolean."""
    normalized = F.lower(F.btrim(text, F.lit(_ASCII_WHITE_SPACE)))
    return F.when(normalized.isin(*_TRUE_VALUES), True).when(
        normalized.isin(*_FALSE_VALUES), False
    )


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Check case-insensitive equality without trimming. Null input returns null."""
    return F.upper(text) == expected.upper()


def first_number(text: Column | str) -> Column:
    """Extract the first sequence of ASCII digits as an int, ignoring surrounding characters."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def split_csv(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    An unterminated quote is closed at the end of the line. Other malformed quoting is treated as plain text.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    terminated_line = F.concat(
        line, F.when(line.rlike(OPENS_QUOTE), '",').otherwise(",")
    )
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
