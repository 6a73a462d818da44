"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. :func:`scan` does that only for regular groups.
Hot groups are range-partitioned across many tasks, and the partial results are then combined using
one summary row per range.

The input is read more than once, so pass the result of a join or an aggregation through
:func:`vouchguard.operators.skew.reusable` first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchguard.operators.skew import find_hot_keys, get_shuffle_partitions
from vouchguard.workspace import store

# A function with the same signature as scan.
Scan = Callable[..., DataFrame]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class _Aggregate:
    """An aggregate in two forms: over an ordered window frame, and over the unordered rows of a range partition."""

    over_frame: Callable[[Column], Column]
    over_range: Callable[[Column], Column]


def _position_if_not_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.col("_place"))


_SUM = _Aggregate(F.sum, F.sum)
_MAX = _Aggregate(F.max, F.max)
_FIRST = _Aggregate(
    lambda value: F.first(value, ignorenulls=True),
    lambda value: F.min_by(value, _position_if_not_null(value)),
)
_LAST = _Aggregate(
    lambda value: F.last(value, ignorenulls=True),
    lambda value: F.max_by(value, _position_if_not_null(value)),
)


@dataclass(frozen=True)
class Measure:
    """A window aggregate with a frame over rows, a frame over range summaries, and a function to merge both results."""

    value: Column
    fold: _Aggregate
    rows: tuple[int, int]
    ranges: tuple[int, int]
    merge: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> Measure:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return Measure(
        F.zeroifnull(value),
        _SUM,
        (_START, 0),
        (_START, -1),
        lambda local, carry: local + F.zeroifnull(carry),
    )


def running_count() -> Measure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> Measure:
    """Return the maximum value up to and including the current row."""
    return Measure(value, _MAX, (_START, 0), (_START, -1), F.greatest)


def group_sum(value: Column) -> Measure:
    """Return the sum over the whole group."""
    return Measure(value, _SUM, (_START, _END), (_START, _END), lambda _, total: total)


def last_non_null(value: Column) -> Measure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return Measure(value, _LAST, (_START, 0), (_START, -1))


def first_row(*cols: str) -> Measure:
    """Return a struct of the given columns from the group's first row."""
    return Measure(
        F.struct(*cols), _FIRST, (_START, 0), (_START, 0), lambda _, first: first
    )


def previous_row(*cols: str) -> Measure:
    """Return a struct of the given columns from the previous row (lag), or null for the group's first row."""
    return Measure(F.struct(*cols), _LAST, (-1, -1), (-1, -1))


def next_row(*cols: str) -> Measure:
    """Return a struct of the given columns from the next row (lead), or null for the group's last row."""
    return Measure(F.struct(*cols), _FIRST, (1, 1), (1, 1))


def split_hot_groups(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups; the latter is ``None`` if there are no hot keys."""
    hot_keys = find_hot_keys(rows, by)
    return (
        (rows, None)
        if hot_keys is None
        else (rows.filter(~hot_keys.matches()), rows.filter(hot_keys.matches()))
    )


def apply_within_groups(
    rows: DataFrame,
    by: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply ``transform``, any series of per-group aggregations and scans, with as few shuffles as skew allows.

    Regular groups are shuffled once for all steps. Hot groups are never gathered into one partition: each
    step redistributes them. ``transform`` is called for each kind of group with the matching scan function.
    """
    regular_df, hot_df = split_hot_groups(rows, by)
    result = transform(regular_df.repartition(*by), _scan_whole_groups)
    return (
        result
        if hot_df is None
        else result.unionByName(transform(hot_df, scan_in_ranges))
    )


def scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure
) -> DataFrame:
    """Add one column per measure, computed over each group sorted by ``order``, which must have no ties."""
    return apply_within_groups(
        rows, by, lambda df, scan_fn: scan_fn(df, by, order, **measures)
    )


def _scan_whole_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure
) -> DataFrame:
    return rows.withColumns(_build_window_columns(measures, by, order))


def scan_in_ranges(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure
) -> DataFrame:
    """Run a range-partitioned :func:`scan` over the few hot groups returned by :func:`split_hot_groups`."""
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    indexed = store(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    segment_key = F.struct("_range", *by).alias("_piece")

    summaries = indexed.groupBy("_range", *by).agg(
        *(
            measure.fold.over_range(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy(*by).orderBy("_range")
    carry_cols = [
        measure.fold.over_frame(F.col(name))
        .over(summary_window.rowsBetween(*measure.ranges))
        .alias(name)
        for name, measure in measures.items()
    ]
    # Safe to broadcast at any data size: at most one row per shuffle partition plus one per hot key.
    carry_df = F.broadcast(
        summaries.select(segment_key, F.struct(*carry_cols).alias("_carried"))
    )

    one_range_per_task = indexed.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_range"
    )
    partial_df = _scan_whole_groups(
        one_range_per_task, ["_range", *by], ["_place"], **measures
    ).select("*", segment_key)
    merged_cols = {
        name: measure.merge(F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        partial_df.join(carry_df, "_piece")
        .withColumns(merged_cols)
        .drop("_piece", "_range", "_place", "_carried")
    )


def _build_window_columns(
    measures: Mapping[str, Measure], by: Sequence[str], order: Sequence[Column | str]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    return {
        name: measure.fold.over_frame(measure.value).over(
            window.rowsBetween(*measure.rows)
        )
        for name, measure in measures.items()
    }
