"""Many-to-one joins that handle data skew from hot or null join keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from vouchguard.operators.cleaning import FillValue, fill_nulls
from vouchguard.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_per_key_set,
    is_broadcastable,
    get_shuffle_partitions,
)
from vouchguard.sources.tables import create_literal_df

Join = Callable[[DataFrame, DataFrame], DataFrame]
HotKeySearch = Callable[[DataFrame, Sequence[str]], HotKeys | None]


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has duplicate keys, which would multiply rows in a join."""


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on the join key ``on``, with defaults for missing values."""

    table: DataFrame
    on: str
    placeholders: Mapping[str, FillValue] = field(default_factory=dict)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _join_salted(
    rows: DataFrame, lookup: DataFrame, hot: HotKeys, spread_by: str, how: str
) -> DataFrame:
    """Join with hot keys split into salt buckets, replicating each key's lookup row to all of its buckets."""
    num_buckets = hot.slice_count()
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*hot.keys, "_salt"], how).drop("_salt")


def _join_with_null_skew(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str
) -> DataFrame:
    """Join with null-key rows shuffled by ``spread_by``. Unlike salting, this doesn't reshuffle a grouped lookup."""
    join_key = F.coalesce(key, F.col(spread_by).cast("string"))
    joined = rows.join(
        lookup.withColumnRenamed(key, "_key"),
        (join_key == F.col("_key")) & F.isnotnull(key),
        how,
    )
    return joined.select(key, *joined.drop(key, "_key").columns)


def _require_matching_key_types(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> list[DataType]:
    """Validate and return the join key types, which must match on both sides for their hashes to agree."""
    key_types = [rows.schema[name].dataType for name in on]
    if [dtype.simpleString() for dtype in key_types] != [
        lookup.schema[name].dataType.simpleString() for name in on
    ]:
        raise TypeError(
            f"The two sides of the join on {', '.join(on)} differ in the types of these columns"
        )
    return key_types


def choose_join_strategy(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    search: HotKeySearch = find_hot_keys,
) -> Join:
    """Return a join function suited to these two tables, or to others with the same keys and similar sizes.

    A small lookup is broadcast. If only ``rows`` is small, its keys are broadcast to prefilter the
    lookup before its shuffle. Otherwise both sides are shuffled, with hot keys redistributed: adaptive query
    execution doesn't split a skewed join whose other side comes directly from an aggregation, as lookups do.
    """
    on = list(on)
    key_types = _require_matching_key_types(rows, lookup, on)
    if is_broadcastable(lookup):
        return lambda left, right: left.join(F.broadcast(right), on, how)
    if is_broadcastable(rows):
        left_keys = F.broadcast(rows.select(on))
        return lambda left, right: left.join(
            right.join(left_keys, on, "left_semi"), on, how
        )
    keeps_unmatched = how in ("left", "left_anti")
    hot_keys = (
        None
        if on == [spread_by]
        else search(rows if keeps_unmatched else rows.dropna(subset=on), on)
    )
    if hot_keys is None:
        return lambda left, right: left.join(right, on, how)
    if hot_keys.is_only_null and key_types == [StringType()]:
        return partial(_join_with_null_skew, key=on[0], spread_by=spread_by, how=how)
    return partial(_join_salted, hot=hot_keys, spread_by=spread_by, how=how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup with unique keys; ``how`` is left, inner, left_semi or left_anti.

    ``spread_by`` is the column to salt by: one that varies within a join key, or the key itself if it is
    unique. ``key_source`` is an optional, cheaper DataFrame with the same keys as ``rows``, used instead
    to estimate size and skew. See :func:`choose_join_strategy` for the available strategies.
    """
    return choose_join_strategy(
        rows if key_source is None else key_source, lookup, on, spread_by, how
    )(rows, lookup)


def enrich(facts: DataFrame, lookups: Sequence[Lookup], fact_key: str) -> DataFrame:
    """Left-join each lookup to the facts and fill nulls with its defaults, keeping one row per fact.

    A single pass over the facts finds the hot keys for all lookups that are too large to broadcast.
    """
    key_sets = [
        (lookup.on,)
        for lookup in lookups
        if lookup.on != fact_key and not is_broadcastable(lookup.table)
    ]
    hot_keys = dict(
        zip(key_sets, find_hot_keys_per_key_set(facts, key_sets), strict=True)
    )
    joined = facts
    for lookup in lookups:
        join_fn = choose_join_strategy(
            facts,
            lookup.table,
            [lookup.on],
            fact_key,
            search=lambda _, on: hot_keys[tuple(on)],
        )
        joined = join_fn(joined, lookup.table)
    return _fill_lookup_defaults(joined, lookups)


def enrich_wide(
    facts: DataFrame, lookups: Sequence[Lookup], fact_key: str
) -> DataFrame:
    """Like :func:`enrich`, but shuffle the facts at most once. Use when they are costly to shuffle and cheap to reread.

    The facts are hashed by ``fact_key`` into one slot per shuffle partition. Only their keys are joined to the large
    lookups, and each match is replicated to the slots that contain its key, so a hot key costs one row per slot.
    """
    large_tables_by_key: dict[str, list[DataFrame]] = {}
    broadcast_lookups = []
    for lookup in lookups:
        _require_matching_key_types(facts, lookup.table, [lookup.on])
        if is_broadcastable(lookup.table):
            broadcast_lookups.append(lookup)
        else:
            large_tables_by_key.setdefault(lookup.on, []).append(lookup.table)
    if len(large_tables_by_key) < 2 or is_broadcastable(facts):
        return enrich(facts, lookups, fact_key)

    num_partitions = get_shuffle_partitions(facts.sparkSession)
    partition_id = F.pmod(F.hash(fact_key), F.lit(num_partitions))
    joined = facts.withColumn("_slot", partition_id).repartitionById(
        num_partitions, "_slot"
    )
    for on, tables in large_tables_by_key.items():
        if on == fact_key:
            lookup_dfs = [table.withColumn("_slot", partition_id) for table in tables]
        else:
            lookup_dfs = [_get_lookup_rows_per_slot(facts, tables, on, partition_id)]
        for lookup_df in lookup_dfs:
            joined = joined.join(
                lookup_df.repartitionById(num_partitions, "_slot"),
                [on, "_slot"],
                "left",
            )
    for lookup in broadcast_lookups:
        joined = joined.join(F.broadcast(lookup.table), lookup.on, "left")
    return _fill_lookup_defaults(joined.drop("_slot"), lookups)


def _get_lookup_rows_per_slot(
    facts: DataFrame, tables: Sequence[DataFrame], on: str, partition_id: Column
) -> DataFrame:
    """Return the lookup values for each join key in the facts, once per ``_slot`` that contains the key."""
    per_key = (
        facts.filter(F.isnotnull(on))
        .groupBy(on)
        .agg(F.collect_set(partition_id).alias("_slot"))
    )
    for table in tables:
        per_key = per_key.join(table, on, "left")
    return per_key.withColumn("_slot", F.explode("_slot"))


def _fill_lookup_defaults(joined: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    return fill_nulls(
        joined,
        {
            name: value
            for lookup in lookups
            for name, value in lookup.placeholders.items()
        },
    )


def _label_keys(table_name: str, keys: DataFrame) -> DataFrame:
    return keys.toDF("key").select(
        F.lit(table_name).alias("lookup_table"), F.col("key").cast("string")
    )


def require_unique_keys(lookup_keys: Mapping[str, DataFrame]) -> None:
    """Raise :class:`DuplicateKeyError` if any of the named single-column DataFrames contains duplicates."""
    counts = (
        union_all(_label_keys(*item) for item in lookup_keys.items())
        .groupBy("lookup_table", "key")
        .count()
    )
    duplicates = (
        counts.filter("count > 1")
        .groupBy("lookup_table")
        .agg(F.min("key"))
        .take(len(lookup_keys))
    )
    if duplicates:
        raise DuplicateKeyError(
            "; ".join(
                f"{name} repeats the key {key!r}" for name, key in sorted(duplicates)
            )
        )


def check_join_cardinality(
    joins: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Compute the cardinality of left joins from key counts, without running the joins.

    Each join is a pair of single-column DataFrames: the fact keys and the lookup keys. Returns one row
    per join with the counts of facts with null, matched and unmatched keys, the number of duplicate
    lookup keys, and the output row count, which is null if it would overflow a bigint.
    """
    key_dfs = [
        _label_keys(name, keys).withColumn("is_fact", F.lit(is_fact))
        for name, pair in joins.items()
        for keys, is_fact in zip(pair, (True, False), strict=True)
    ]
    join_names = create_literal_df(
        key_dfs[0].sparkSession, ([name] for name in joins), "lookup_table string"
    )
    key_counts = (
        union_all([*key_dfs, join_names])
        .groupBy("lookup_table", "key")
        .agg(
            F.expr("count_if(is_fact) AS facts"),
            F.expr("count_if(NOT is_fact AND key IS NOT NULL) AS partners"),
        )
    )
    return key_counts.groupBy("lookup_table").agg(
        F.expr("sum(if(key IS NULL, facts, 0)) AS null_keys"),
        F.expr("sum(if(partners > 0, facts, 0)) AS matched"),
        F.expr("sum(if(key IS NOT NULL AND partners = 0, facts, 0)) AS dangling"),
        F.expr("count_if(partners > 1) AS repeated_keys"),
        F.expr(
            "try_cast(sum(CAST(facts AS DECIMAL(19)) * greatest(partners, 1)) AS BIGINT) AS joined_rows"
        ),
    )
