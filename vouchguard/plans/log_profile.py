"""Incremental monthly profiling of the reward log, avoiding a full recompute."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchguard.functions.sqltext import identifier
from vouchguard.functions.times import DAY, UNKNOWN_MONTH, month_label, utc_month
from vouchguard.operators.cells import IS_NOT_NULL, SLOT_TYPES, Cells
from vouchguard.operators.joins import union_all
from vouchguard.registry import job
from vouchguard.sources.loading import load_table
from vouchguard.sources.tables import BatchTable, write_table
from vouchguard.workspace import Materializer, resolve_output_path, scratch

_VALUE_KEY = ["column_no", *SLOT_TYPES]

# A month is encoded as its first day, in days since the epoch. Rows with a null timestamp sort after all months.
_NULL_MONTH_SENTINEL = 2**31 - 1

# Each state row holds one of: a value and its earliest known month, a column's monthly totals as of
# that month's last merge, or a delta to a month's count of new values.
_STATE_SCHEMA = (
    "month int, column_no int, whole bigint, real double, text string, "
    "cells bigint, nulls bigint, digest bigint, new_values bigint"
)
_IS_SUMMARY_ROW = "new_values IS NOT NULL"


class MonthlyProfile:
    """Cumulative profile of an append-only log, with incremental state stored in ``folder``.

    Each run counts rows per month, reading only ``timestamp_col``, and merges all months with new rows
    in a single commit, regardless of how late the rows arrived. Entire months may be dropped from the
    log once they have been merged.
    """

    def __init__(self, spark: SparkSession, folder: str, timestamp_col: str) -> None:
        self._folder = folder
        self._at = timestamp_col
        self._month = F.coalesce(
            F.unix_date(utc_month(timestamp_col)), F.lit(_NULL_MONTH_SENTINEL)
        ).alias("month")
        self._state = BatchTable(
            spark, f"{folder}/state", StructType.fromDDL(_STATE_SCHEMA)
        )

    def take_in(self, log_df: DataFrame) -> DataFrame:
        """Merge unprocessed log rows into the profile, then write and return it."""
        if months := self._grown_months(log_df):
            with scratch(log_df.sparkSession) as materialize:
                self._state.commit(
                    self._state.next_number(),
                    self._additions(log_df.filter(self._within(months)), materialize),
                )
        totals = _compute_running_totals(self._state.read().filter(_IS_SUMMARY_ROW))
        profile = (
            Cells({"log": log_df})
            .named(totals)
            .select("log_month", "column_name", *totals.columns[2:])
        )
        return write_table(profile, f"{self._folder}/profile")

    def _extent(self) -> list[Column]:
        return [
            F.count("*").alias("cells"),
            F.bit_xor(F.xxhash64(self._at)).alias("digest"),
        ]

    def _grown_months(self, log_df: DataFrame) -> list[int]:
        """Return the months whose row count grew since the last merge. Raise if a month changed without growing."""
        summaries_by_month = (
            self._state.read().filter("cells IS NOT NULL").groupBy("month")
        )
        latest = summaries_by_month.agg(F.max("cells"), F.max_by("digest", "cells"))
        stored = {month: stats for month, *stats in latest.collect()}
        current = {
            month: stats
            for month, *stats in log_df.groupBy(self._month)
            .agg(*self._extent())
            .collect()
        }
        changed = sorted(
            month for month, stats in current.items() if stats != stored.get(month)
        )
        if incomplete := [
            month
            for month in changed
            if month in stored and current[month][0] <= stored[month][0]
        ]:
            raise ValueError(
                f"The log lacks rows that were profiled before, in {', '.join(map(_label, incomplete))}"
            )
        return changed

    def _within(self, months: Collection[int]) -> Column:
        """Build a filter for the given months, with timestamp ranges that enable data skipping."""
        timestamp_col = identifier(self._at)
        predicates = [
            (
                f"{timestamp_col} BETWEEN timestamp_micros({month * DAY}) AND timestamp_micros({(month + 31) * DAY})"
                if month != _NULL_MONTH_SENTINEL
                else f"{timestamp_col} IS NULL"
            )
            for month in months
        ]
        return F.expr(" OR ".join(predicates)) & self._month.isin(*months)

    def _additions(self, df: DataFrame, materialize: Materializer) -> DataFrame:
        """Compute the state rows to append for whole months of data. A value's first month can only move earlier."""
        null_counts = F.array(
            *(F.count_if(F.isnull(identifier(name))) for name in df.columns)
        )
        counts = (
            df.groupBy(self._month)
            .agg(*self._extent(), null_counts.alias("nulls"))
            .selectExpr(
                "month",
                "cells",
                "digest",
                "posexplode(nulls) AS (column_no, nulls)",
                "0L AS new_values",
            )
        )
        incoming = Cells({"log": df}).rows(month=self._month).filter(IS_NOT_NULL)
        known = (
            self._state.read()
            .filter(f"NOT {_IS_SUMMARY_ROW}")
            .select(*_VALUE_KEY, F.col("month").alias("known_month"))
        )
        first_seen_updates = materialize(
            union_all([incoming, known])
            .groupBy(*_VALUE_KEY)
            .agg(
                F.min("month").alias("month"), F.min("known_month").alias("known_month")
            )
            .filter("known_month IS NULL OR month < known_month")
        )
        new_value_deltas = (
            first_seen_updates.selectExpr(
                "column_no",
                "stack(2, month, 1L, known_month, -1L) AS (month, new_values)",
            )
            .dropna()
            .groupBy("month", "column_no")
            .agg(F.sum("new_values").alias("new_values"))
        )
        return union_all([first_seen_updates, counts, new_value_deltas])


def _label(month: int) -> str:
    return (
        UNKNOWN_MONTH
        if month == _NULL_MONTH_SENTINEL
        else f"{date(1970, 1, 1) + timedelta(month):%Y-%m}"
    )


def _compute_running_totals(summaries: DataFrame) -> DataFrame:
    monthly_totals = summaries.groupBy("month", "column_no").agg(
        F.max("cells").alias("cells"),
        F.max_by("nulls", "cells").alias("nulls"),
        F.sum("new_values").alias("new_values"),
    )
    cumulative_window = Window.partitionBy("column_no").orderBy("month")
    return monthly_totals.select(
        "column_no",
        month_label(
            F.date_from_unix_date(F.nullif("month", F.lit(_NULL_MONTH_SENTINEL)))
        ).alias("log_month"),
        F.sum("cells").over(cumulative_window).alias("row_count"),
        F.sum("nulls").over(cumulative_window).alias("null_count"),
        F.sum("new_values").over(cumulative_window).alias("distinct_value_count"),
        "new_values",
    )


@job
def profile_incremental_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the reward log profile: cumulative counts and new values per UTC month and column.

    The state and profile are stored in ``<output_dir>/reward_log_profile``. Subsequent runs profile only
    the months that are new or have gained rows.
    """
    profile = MonthlyProfile(
        spark,
        resolve_output_path(spark, output_dir, "reward_log_profile"),
        "created_at",
    )
    return profile.take_in(load_table(spark, input_dir, "user_referral_logs"))
