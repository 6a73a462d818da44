"""Format values as strings for reports and profiles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier


def boolean_text(flag: Column) -> Column:
    """Format a boolean as 'True' or 'False'."""
    return F.when(flag, "True").when(~flag, "False")


def format_timestamp_ntz(timestamp: Column, digits_per_step: int) -> Column:
    """A zoneless time like 2025-03-07 09:15:02, any fraction padded to a multiple of so many digits."""
    # Use a cast because date_format would shift times that fall in the session time zone's DST gap.
    text = timestamp.cast("string")
    fraction_length = F.length(F.split_part(text, F.lit("."), F.lit(2)))
    return F.concat(
        text, F.repeat(F.lit("0"), F.pmod(-fraction_length, F.lit(digits_per_step)))
    )


def format_double(number: Column) -> Column:
    """Format a double as the shortest round-trip string, with no exponent and at least one decimal place."""

    def to_fixed_point(scientific: Column) -> Column:
        digits = F.regexp_replace(scientific, r"e.*|\D", "")
        point_pos = F.split_part(scientific, F.lit("e"), F.lit(2)).cast("int") + 1
        left_pad = F.repeat(F.lit("0"), 1 - point_pos)
        right_pad = F.repeat(F.lit("0"), point_pos + 1 - F.length(digits))
        padded = F.concat(left_pad, digits, right_pad)
        unsigned = F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)
        return F.concat(F.regexp_extract(scientific, "^-?", 0), unsigned)

    candidates = F.transform(
        F.lit([f"%.{decimals}e" for decimals in range(17)]),
        lambda fmt: F.printf(fmt, number),
    )
    shortest = F.slice(
        F.filter(candidates, lambda text: text.cast("double") == number), 1, 1
    )
    is_finite = F.abs(number) < float("inf")
    fallback = F.replace(number.cast("string"), F.lit("Infinity"), F.lit("inf"))
    return F.coalesce(
        F.when(is_finite, F.get(F.transform(shortest, to_fixed_point), 0)), fallback
    )


def format_csv_record(col_names: Sequence[str]) -> Column:
    """Format string columns as one CSV record, quoting fields only when needed."""
    fields = (
        f"""if({name} RLIKE r'[,"\\r\\n]', '"' || replace({name}, '"', '""') || '"', nvl({name}, ''))"""
        for name in map(identifier, col_names)
    )
    return F.expr(f"concat_ws(',', {', '.join(fields)})")
