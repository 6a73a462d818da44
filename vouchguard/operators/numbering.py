"""Gapless row numbering without a single-partition window, and a stored table keyed by row number."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier
from vouchguard.operators.joins import lookup_join, union_all
from vouchguard.sources.tables import COMPRESSION_CODEC, KeyedTable
from vouchguard.workspace import checkpoint, store

# The documented layout of monotonically_increasing_id: partition ID in the upper bits, row index in the lower 33.
_PARTITION_ID = "CAST(shiftright(_place, 33) AS INT)"
_ROW_IN_PARTITION = f"(_place & {2**33 - 1})"


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    in_order: bool = True,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> NumberedRows:
    """Prepend ``output_col``, numbering rows from ``start`` by ``order_by``, which must have no ties.

    The rows are range-partitioned, sorted and materialized, so every later read sees the same partitions.
    A row's number is its index within its partition offset by the sizes of the preceding partitions; only
    those sizes, one per partition, are collected to the driver.

    With ``in_order`` the output partitions stay in row number order, ready for an ordered write. Otherwise
    the rows are stored in columnar format, which is cheaper to filter and join. ``finish`` is a row-level
    transformation. It is applied after the shuffle, where range boundary sampling can't make it run twice.
    """
    sorted_df = (
        df.repartitionByRange(*order_by)
        .transform(finish)
        .sortWithinPartitions(*order_by)
    )
    materialize = checkpoint if in_order else store
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    sizes = dict(indexed.groupBy(F.expr(_PARTITION_ID)).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=start,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID}] + {_ROW_IN_PARTITION}"
    )
    return NumberedRows(
        indexed.select(row_number.alias(output_col), "*").drop("_place"),
        sum(sizes.values()),
    )


class NumberedTable(KeyedTable):
    """A :class:`KeyedTable` whose key is a row number.

    Superseded rows are tracked in a bitmap with one bit per row number. Reads can broadcast the bitmap and
    avoid shuffling the rows even when the keys themselves are far too large to broadcast.
    """

    _codec = COMPRESSION_CODEC

    def __init__(self, spark: SparkSession, path: str, row_number_col: str) -> None:
        super().__init__(spark, path, [row_number_col])
        self._number = identifier(row_number_col)

    def _combine(self, folders: Sequence[str], predicate: Column) -> DataFrame:
        if len(folders) < 2:
            return super()._combine(folders, predicate)
        layers = union_all(
            self._scan([folder]).withColumn("_age", F.lit(i))
            for i, folder in enumerate(folders)
        )
        df = layers.filter(predicate).withColumn(
            "_word", F.expr(f"shiftright({self._number}, 6)")
        )
        mask = f"shiftleft(1L, int({self._number} & 63))"
        superseded_bits = F.array(
            *(
                F.expr(f"bit_or({mask}) FILTER (WHERE _age > {i})")
                for i in range(len(folders))
            )
        )
        bitmaps = store(
            df.filter("_age > 0")
            .groupBy("_word")
            .agg(superseded_bits.alias("_replaced"))
        )
        joined = lookup_join(df, bitmaps, ["_word"], spread_by="_word")
        return joined.filter(f"(nvl(_replaced[_age], 0) & {mask}) = 0").drop(
            "_word", "_age", "_replaced"
        )
