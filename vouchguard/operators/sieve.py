"""Prefilter a large table with Bloom filters before it is shuffled for an exact join."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier
from vouchguard.operators.skew import is_broadcastable

# Maximum number of 64-bit words per filter, regardless of key count. More keys raise the false positive rate.
_WORDS = 2**18
_BITS_PER_KEY = 3


def _bloom_word_and_mask(col_name: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a column's value."""
    hash_sql = f"xxhash64({identifier(col_name)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {58 - 6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return F.expr(f"{hash_sql} & {_WORDS - 1}"), F.expr(" | ".join(bit_exprs))


def sieve(df: DataFrame, keys_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return all rows where any of the given columns matches one of its keys, possibly with false positives.

    Each column's keys are a single-column DataFrame of the same type; null keys are ignored. Each key set
    is broadcast as a Bloom filter of bounded size. A broadcastable ``df`` is returned unfiltered.
    """
    if is_broadcastable(df):
        return df
    joined, match_conditions = df, []
    for i, (col_name, keys) in enumerate(keys_by_column.items()):
        (word_index, mask), word_col, bits_col = (
            _bloom_word_and_mask(col_name),
            f"_word{i}",
            f"_bits{i}",
        )
        bloom_df = (
            keys.toDF(col_name)
            .dropna()
            .groupBy(word_index.alias(word_col))
            .agg(F.bit_or(mask).alias(bits_col))
        )
        joined = joined.join(
            F.broadcast(bloom_df), word_index == F.col(word_col), "left"
        )
        match_conditions.append(F.col(bits_col).bitwiseAND(mask) == mask)
    return joined.filter(reduce(operator.or_, match_conditions)).select(df.columns)
