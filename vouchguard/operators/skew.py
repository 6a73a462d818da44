"""Size checks and hot key detection used to choose the strategy for joins and ordered scans.

Both only affect how work is distributed. A wrong estimate hurts performance but never changes a result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier
from vouchguard.jvm import broadcast_limit, estimated_bytes
from vouchguard.workspace import Materializer, store

# Fraction of rows sampled to detect hot keys. Very large tables can use a much smaller fraction.
SAMPLE_FRACTION_KEY = "spark.vouchguard.skew.sampleFraction"

# A key outside the top N holds less than 1/N of the rows and is not treated as hot.
_MAX_HOT_KEYS = 4096
_MIN_SAMPLED_ROWS = 10

# Hot key slices are smaller than a partition by this factor, since hashing distributes them unevenly.
_SLICES_PER_PARTITION = 32

# xxhash64 skips nulls, so an all-null key hashes to the seed.
_NULL_HASH = 42


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's size estimate lies within ``spark.sql.autoBroadcastJoinThreshold``.

    No job runs. The estimate starts from file sizes and takes no credit for filters or grouping, and
    it multiplies the sides of a join, so the result of a join is rarely small until it is stored.
    """
    threshold = broadcast_limit(rows.sparkSession)
    return threshold >= 0 and estimated_bytes(rows) <= threshold


def reusable(rows: DataFrame, keep: Materializer = store) -> DataFrame:
    """Materialize a DataFrame unless it is broadcastable, so it is cheap to reread and has a known size."""
    return rows if is_broadcastable(rows) else keep(rows)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, keys))})"


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` that would overload a task, as a mapping from key hash to slice count.

    The hashes are embedded in query plans as literals, so the same keys are hot in every table and on every retry.
    """

    keys: Sequence[str]
    slices: Mapping[int, int]

    @property
    def is_only_null(self) -> bool:
        """Whether null is the only hot key."""
        return set(self.slices) == {_NULL_HASH}

    def matches(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return F.expr(
            f"{_key_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.slices)})"
        )

    def slice_count(self) -> Column:
        """Return the number of slices for a row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices.items()
        )
        return F.when(
            self.matches(), F.expr(f"map({entries})[{_key_hash(self.keys)}]")
        ).otherwise(1)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys, including null, with at least half the rows of an average shuffle partition, or None."""
    return find_hot_keys_per_key_set(rows, [keys])[0]


def find_hot_keys_per_key_set(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys | None]:
    """Like :func:`find_hot_keys`, but check several sets of key columns in a single pass."""
    if not key_sets or is_broadcastable(rows):
        return [None] * len(key_sets)
    spark = rows.sparkSession
    key_cols = dict.fromkeys(name for keys in key_sets for name in keys)
    sample = rows.select(*key_cols).sample(
        float(spark.conf.get(SAMPLE_FRACTION_KEY, "0.01")), seed=0
    )
    hashes = sample.selectExpr(
        f"posexplode(array({', '.join(map(_key_hash, key_sets))})) AS (key_set, key_hash)"
    )
    counts = hashes.groupingSets(
        [["key_set", "key_hash"], ["key_set"]], "key_set", "key_hash"
    ).count()
    frequent_keys = counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS).orderBy(
        F.desc("count")
    )
    key_counts: list[dict[int | None, int]] = [{} for _ in key_sets]
    for key_set, key_hash, count in frequent_keys.take(
        len(key_sets) * (_MAX_HOT_KEYS + 1)
    ):
        key_counts[key_set][key_hash] = count
    return [
        _select_hot_keys(*pair, get_shuffle_partitions(spark))
        for pair in zip(key_sets, key_counts, strict=True)
    ]


def _select_hot_keys(
    keys: Sequence[str], counts: Mapping[int | None, int], num_partitions: int
) -> HotKeys | None:
    """Select the hot keys from sampled row counts per key hash. ``counts[None]`` holds the sample size."""
    rows_per_partition = counts.get(None, 0) / num_partitions
    slices = {
        key_hash: math.ceil(_SLICES_PER_PARTITION * count / rows_per_partition)
        for key_hash, count in counts.items()
        if key_hash is not None and count >= rows_per_partition / 2
    }
    return HotKeys(keys, slices) if slices else None


def with_tie_breaker(
    rows: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` as a final sort key, so range partitioning can split identical rows of a hot key.

    If any key is hot, the rows get unique ids and are materialized so that task retries see the same ids.
    Otherwise the column is a literal 0 and adds no overhead.
    """
    if find_hot_keys(rows, keys) is None:
        return rows.withColumn(output_col, F.lit(0))
    return store(rows.withColumn(output_col, F.monotonically_increasing_id()))
