"""Month-over-month drift in column value distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_monthly_drift(
    df: DataFrame, month: Column, monitored_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count, null rate and distribution drift for each ``month`` and monitored column.

    ``distance`` is the total variation distance from the previous calendar month, treating null as a
    distinct value. It is null if the previous month has no rows.
    """
    group_keys = ["month", "column_name"]
    counts_df = (
        df.select(
            month.alias("month"),
            *(F.col(name).cast("string") for name in monitored_cols)
        )
        .filter("month IS NOT NULL")
        .unpivot("month", list(monitored_cols), "column_name", "value")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("cells"))
    )
    comparison_df = (
        counts_df.selectExpr(
            "stack(2, month, cells, 0L, add_months(month, 1), 0L, cells) AS (month, now, before)",
            "column_name",
            "value",
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    # Small enough to broadcast: one row per calendar month and column.
    totals_df = comparison_df.groupBy(*group_keys).agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("rows_before")
    )
    return (
        comparison_df.join(F.broadcast(totals_df.filter("row_count > 0")), group_keys)
        .groupBy(*group_keys, "row_count")
        .agg(
            F.expr("sum(if(value IS NULL, now, 0)) / row_count AS null_share"),
            F.expr(
                "sum(abs(now / row_count - try_divide(before, rows_before))) / 2 AS distance"
            ),
        )
        .withColumn("distance", F.expr("if(distance > 1, 1, distance)"))
    )
