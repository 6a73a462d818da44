"""Temporal joins and counts, implemented as ordered scans that avoid pairwise joins and split hot keys.

Timestamp columns must be non-null. Durations are in microseconds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchguard.functions.times import micros_between, time_bucket_start
from vouchguard.operators.joins import lookup_join, union_all
from vouchguard.operators.scans import (
    Scan,
    last_non_null,
    next_row,
    previous_row,
    running_count,
    running_sum,
    scan,
    scan_in_ranges,
    split_hot_groups,
)
from vouchguard.operators.skew import reusable


def build_state_periods(
    states: DataFrame,
    by: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    scan_fn: Scan,
) -> DataFrame:
    """Merge consecutive states with equal ``value_cols`` into periods: ``period_no``, ``started_at`` and ``ended_at``.

    A group must have at most one state per timestamp. Each period ends when the group's next one starts,
    and the last is open-ended.
    """
    with_previous = scan_fn(states, by, [time_col], _before=previous_row(*value_cols))
    changes = with_previous.filter(
        ~F.col("_before").eqNullSafe(F.struct(*value_cols))
    ).drop("_before")
    periods = scan_fn(
        changes, by, [time_col], period_no=running_count(), _after=next_row(time_col)
    )
    bounds = F.col(time_col).alias("started_at"), F.col("_after")[time_col].alias(
        "ended_at"
    )
    return periods.select(*by, "period_no", *value_cols, *bounds)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    by: Sequence[str],
    event_at: str,
    version_at: str,
) -> DataFrame:
    """Left join each event to the latest version at or before its timestamp.

    A key must have at most one version per timestamp.
    """
    version_cols = [name for name in versions.columns if name not in by]
    timeline = union_all(
        [
            events.withColumns(
                {"_at": F.col(event_at), "_tie": F.xxhash64(*events.columns)}
            ),
            versions.select(
                *by,
                F.col(version_at).alias("_at"),
                F.struct(*version_cols).alias("_version"),
            ),
        ]
    )
    # Versions have a null tie-breaker, so they sort before events with the same timestamp.
    scanned = scan(
        reusable(timeline),
        by,
        ["_at", "_tie"],
        _in_force=last_non_null(F.col("_version")),
    )
    return scanned.filter("_tie IS NOT NULL").select(*events.columns, "_in_force.*")


def count_following_events(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    probe_at: str,
    event_at: str,
    span: int,
) -> DataFrame:
    """Return the first event and the event count in ``[probe_at, probe_at + span]`` for each probe.

    Probes must be distinct, and those without events are dropped. The result has the probe columns, the
    first event's columns and ``event_count``. Events with the same timestamp are ordered by their other columns.
    """
    event_cols = [
        event_at,
        *(name for name in events.columns if name not in [*by, event_at]),
    ]
    start_sql = f"unix_micros({probe_at})"
    # The scan runs in descending time order. On ties, an interval's end sorts before the events and its start after.
    bounds = F.expr(
        f"stack(2, {start_sql} + {span}, -1, {start_sql}, 1) AS (_at, _side)"
    )
    timeline = union_all(
        [
            probes.select("*", bounds, F.xxhash64(*probes.columns).alias("_tie")),
            events.select(
                *by,
                F.unix_micros(event_at).alias("_at"),
                F.struct(*event_cols).alias("_event"),
            ),
        ]
    ).fillna(0, ["_side"])
    scanned = scan(
        reusable(timeline),
        by,
        [F.desc("_at"), "_side", F.desc("_event"), "_tie"],
        _passed=running_sum(F.expr("if(_side = 0, 1, 0)")),
        _next=last_non_null(F.col("_event")),
    )
    return (
        scanned.filter("_side != 0")
        .groupBy(*probes.columns)
        .agg(
            F.expr("sum(_side * _passed) AS event_count"),
            F.max_by("_next", "_side").alias("_first"),
        )
        .filter("event_count > 0")
        .select(*probes.columns, "_first.*", "event_count")
    )


def with_trailing_counts(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    spans: Mapping[str, int],
    row_id: str,
) -> DataFrame:
    """Add a column per named span that counts the group's rows in the trailing window ``(time - span, time]``.

    Each count is the difference of two running counts, which takes linear time, unlike a sliding window frame.
    """
    regular_df, hot_df = split_hot_groups(df, by)
    window = Window.partitionBy(*by).orderBy(F.unix_micros(time_col))

    def count_up_to(offset: int) -> Column:
        return F.count("*").over(window.rangeBetween(Window.unboundedPreceding, offset))

    regular_result = regular_df.withColumns(
        {name: count_up_to(0) - count_up_to(-span) for name, span in spans.items()}
    )
    if hot_df is None:
        return regular_result

    # For hot groups, look up the running count at each distinct timestamp and at the start of each of its spans.
    timestamp_counts = hot_df.groupBy(*by, time_col).agg(F.count("*").alias("_rows"))
    probes = timestamp_counts.withColumn(
        "_back", F.explode(F.lit(sorted({0, *spans.values()})))
    )
    timeline = probes.withColumn("_at", F.unix_micros(time_col) - F.col("_back"))
    scanned = scan_in_ranges(
        timeline,
        by,
        ["_at", "_back"],
        _total=running_sum(F.expr("if(_back = 0, _rows, 0)")),
    )
    hot_counts = scanned.groupBy(*by, time_col).agg(
        *(
            F.expr(
                f"sum(CASE _back WHEN 0 THEN _total WHEN {span} THEN -_total END)"
            ).alias(name)
            for name, span in spans.items()
        )
    )
    return regular_result.unionByName(
        lookup_join(hot_df, hot_counts, [*by, time_col], spread_by=row_id)
    )


def sessionize(
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    gap: int,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Split each group's events into sessions at gaps of at least ``gap``, returning one numbered row per session.

    ``count_conditions`` maps output columns to the predicates whose matching events they count. Events in
    the same time bucket of length ``gap`` always share a session, so they are pre-aggregated. The window
    then holds at most one row per time bucket, regardless of how many events the group has.
    """
    buckets = events.groupBy(*by, time_bucket_start(time_col, gap)).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    window = Window.partitionBy(*by).orderBy("started_at")
    idle_micros = micros_between(F.lag("ended_at").over(window), "started_at")
    sessionized = buckets.withColumn(
        "burst_no", F.sum(F.when(idle_micros < gap, 0).otherwise(1)).over(window)
    )
    return sessionized.groupBy(*by, "burst_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
