"""Per-key deduplication, top-N selection and event log aggregation.

Each task reduces its rows map-side before the shuffle, so even a hot key with a third of all rows
costs no more than any other key. Rows with a null key form a single group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier


def _struct(columns: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(map(identifier, columns))})")


def keep_first(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keep the row with the lowest ``id_col`` per key. Ids must be non-null and unique except for exact duplicates.

    Each column is aggregated separately so that Spark can prune unused columns from the scan.
    """
    value_cols = [identifier(name) for name in df.columns if name not in keys]
    agg_exprs = [
        F.expr(f"min_by({name}, {identifier(id_col)}) AS {name}") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*map(identifier, df.columns))


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by`` with nulls first. Only exact duplicates may tie."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(_struct(value_cols), _struct(order_by)).alias("_kept")
    )
    return latest_df.select(*keys, "_kept.*").selectExpr(*map(identifier, df.columns))


def keep_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``rank_col``.

    For small ``n``, Spark pushes the row number limit down to each task before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def aggregate_event_log(
    events_df: DataFrame,
    key: str,
    flag: str,
    when_set: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate an event log or stream to one row per key, indicating whether ``flag`` was ever true.

    ``when_set`` and ``overall`` map output columns to the source columns whose maximum they hold, over
    flagged events and all events respectively. The values may come from different events.
    """
    return events_df.groupBy(key).agg(
        F.bool_or(flag).alias(flag),
        *(
            F.expr(
                f"max({identifier(source)}) FILTER (WHERE {identifier(flag)})"
            ).alias(name)
            for name, source in when_set.items()
        ),
        *(F.max(source).alias(name) for name, source in (overall or {}).items()),
    )
