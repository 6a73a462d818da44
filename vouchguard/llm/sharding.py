"""Deterministically shuffle rows into shards using a Feistel permutation of the row numbers.

A row's shard and slot are computed directly from its row number, and the mapping is invertible.
Readers can therefore resume from any position, and a new epoch only needs a new seed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from vouchguard.functions.sqltext import identifier
from vouchguard.llm.columns import row_struct
from vouchguard.operators.numbering import number_rows
from vouchguard.operators.skew import with_tie_breaker
from vouchguard.sources.tables import write_table

# Each double round updates one half of the value and then the other.
_DOUBLE_ROUNDS = 5


def _quotient(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``, implemented as column expressions.

    Each index is treated as a cell in a nearly square grid. Rounds alternate between shifting the row by a
    hash of the column and the column by a hash of the row (Black and Rogaway, 2002). Fewer than
    ``sqrt(size)`` cells are out of range. Cycle walking maps these back into range and visits each
    out-of-range cell at most once, so it always terminates.
    """

    size: int
    seed: int = 0

    @property
    def _width(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    @property
    def _height(self) -> int:
        return max(-(-self.size // self._width), 1)

    def apply(self, index: Column) -> Column:
        """Return the permuted position of an index."""
        return self._walk(
            index, lambda cell: self._rounds(cell, range(2 * _DOUBLE_ROUNDS), 1)
        )

    def invert(self, position: Column) -> Column:
        """Return the original index for a permuted position."""
        return self._walk(
            position,
            lambda cell: self._rounds(cell, range(2 * _DOUBLE_ROUNDS)[::-1], -1),
        )

    def _rounds(self, cell: Column, rounds: range, direction: int) -> Column:
        def apply_round(acc: Column, round_id: Column) -> Column:
            row = _quotient(acc, self._width)
            column = acc % self._width

            def shift(half: Column, other: Column, modulus: int) -> Column:
                return F.pmod(
                    half
                    + direction
                    * (F.xxhash64(F.lit(self.seed), round_id, other) % modulus),
                    F.lit(modulus),
                )

            row_shifted = shift(row, column, self._height) * self._width + column
            return F.when(round_id % 2 == 0, row_shifted).otherwise(
                row * self._width + shift(column, row, self._width)
            )

        return F.aggregate(F.lit(list(rounds)), cell, apply_round)

    def _walk(self, index: Column, permute: Callable[[Column], Column]) -> Column:
        def advance(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(permute(cell))

        walk_steps = F.array_repeat(F.lit(True), self._width * self._height - self.size)
        permuted = F.array(permute(index.cast("long")))
        return F.transform(
            permuted,
            lambda cell: F.when(cell < self.size, cell).otherwise(
                F.aggregate(walk_steps, cell, advance)
            ),
        )[0]


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``shard`` and zero-based ``slot`` within it. Shard sizes differ by at most one row.

    The result depends only on the rows and the seed, not on input order or partitioning. Rows are
    numbered in ``key`` order, nulls first, with ties broken by a hash of all non-variant atomic columns.
    Duplicate rows each get their own slot. All columns are shuffled once, so select only those needed.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    atomic_columns = [
        identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    key_columns = {f"key_{i}": F.col(identifier(name)) for i, name in enumerate(key)}
    sort_keys = key_columns | {"tie": F.xxhash64(*atomic_columns)}
    keyed = df.select(
        row_struct(df.drop("shard", "slot")).alias("row"),
        *map(Column.alias, sort_keys.values(), sort_keys),
    )
    uniquely_keyed = with_tie_breaker(keyed, list(key_columns or sort_keys), "copy")
    numbered, n_rows = number_rows(
        uniquely_keyed, [*sort_keys, "copy"], "number", start=0, in_order=False
    )
    permuted = numbered.select(
        "row", FeistelPermutation(n_rows, seed).apply(F.col("number")).alias("position")
    )
    return permuted.selectExpr(
        "row.*",
        f"CAST(position % {n_shards} AS INT) AS shard",
        f"position div {n_shards} AS slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to ``<output_dir>/shards``, partitioned by shard.

    Large shards are written by multiple tasks. Within a shard, file name order matches slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(ordered, f"{output_dir}/shards", ["shard"])
