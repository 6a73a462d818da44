"""UTC and local timestamp helpers that are independent of the session time zone.

Spark's date functions and casts interpret timestamps in the session time zone. These helpers use
epoch microseconds and TIMESTAMP_NTZ values instead, so session settings cannot affect the results.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier, literals
from vouchguard.jvm import zone_ids

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UNKNOWN_MONTH = "unknown"

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"

# IANA names that Spark resolves but the JVM omits from its available zone IDs.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * DAY))


def ntz_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ."""
    return F.expr(EPOCH_SQL) + micros * F.expr(MICROSECOND_SQL)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return ntz_from_micros(F.unix_micros(timestamp))


def to_local_ntz(timestamp: Column | str, zone: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in ``zone``, or null if ``zone`` is null. See :func:`known_zone`."""
    return to_utc_ntz(F.from_utc_timestamp(timestamp, zone))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_label(date_col: Column) -> Column:
    """Format a date or TIMESTAMP_NTZ as yyyy-MM, or 'unknown' if it is null."""
    return F.coalesce(
        F.date_format(date_col.cast("date"), "yyyy-MM"), F.lit(UNKNOWN_MONTH)
    )


def time_bucket_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of ``bucket_micros`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(bucket_micros)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / SECOND


@cache
def _zone_names() -> tuple[str, ...]:
    jvm_zones = {
        name
        for name in zone_ids(SparkSession.active())
        if not name.startswith("SystemV/")
    }
    return tuple(sorted(jvm_zones.union(_UNLISTED_ZONES)))


def known_zone(col_name: str) -> Column:
    """Return the column value if it exactly matches an IANA zone name, else null. Invalid zones would fail the job."""
    return F.expr(
        f"if({identifier(col_name)} IN ({literals(_zone_names())}), {identifier(col_name)}, NULL)"
    )
