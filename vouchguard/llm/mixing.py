"""Mix sources by target weight, interleaving them so any contiguous range has roughly the target proportions.

Each source's documents are shuffled and concatenated once per epoch, then split into fixed-size blocks.
Slot ``k`` of the mix is assigned to the source whose cumulative weight interval contains the ``k``-th van der
Corput point, and a source's ``r``-th slot gets its ``r``-th block. Within any range of slots, a source's
deviation from its target share, measured in blocks, grows only logarithmically with the range length.

All steps are DataFrame operations. Sorts and running sums are partitioned by range rather than by source,
so they scale regardless of the number of sources or the skew in their sizes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.llm.columns import locator, row_struct, word_count
from vouchguard.operators.joins import lookup_join
from vouchguard.operators.numbering import number_rows
from vouchguard.operators.scans import running_sum, scan_in_ranges
from vouchguard.operators.skew import get_shuffle_partitions
from vouchguard.workspace import store

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_STRIPES_PER_PARTITION = 64


def fixed_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Weight sources by name. Unlisted sources and the null source get ``default_weight``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return lambda df: df.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
    )


def temperature_weights(exponent: float) -> WeightFunction:
    """Weight each source by its size raised to ``exponent``: 1 is proportional to size, and 0 is uniform."""
    return lambda df: df.withColumn("weight", F.pow("source_size", exponent))


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources ordered by name, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("is_null", F.isnull("source"))
        ranked_df = number_rows(
            flagged_df, ["is_null", "source"], "place", start=0, in_order=False
        ).rows
        weight = F.lit([float(weight) for weight in weights])[
            F.col("place") % len(weights)
        ]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Recipe:
    """Mix configuration: sample ``budget`` times the corpus size, using each document at most ``max_epochs`` times."""

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: int = 1
    block_size: int = 2048
    seed: int = 0


class Mix(NamedTuple):
    """The three DataFrames that describe a mix.

    ``documents`` has each input row's ``row_id``, ``locator``, ``source`` and ``size``. ``sources`` has each
    source's ``source_size``, ``weight`` and ``target``. ``pieces`` maps each document chunk (``length`` tokens
    starting at ``doc_offset``, in a given ``epoch``) to a ``slot`` and a ``block_offset`` in that slot's block.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Join on ``source``, wrapping the join key in a struct to make the join null-safe."""
    lookup_df = sources_df.withColumn("key", F.struct("source")).drop("source")
    keyed_df = df.withColumn("key", F.struct("source"))
    return lookup_join(
        keyed_df, lookup_df, ["key"], spread_by="row_id", how="inner"
    ).drop("key")


def _allocate_budget(metadata_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source's target exceeds its capacity."""
    sizes_df = store(
        metadata_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = recipe.weigh(sizes_df).withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    capacity = F.col("source_size") * recipe.max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= capacity
        remaining_budget = F.sum("source_size") * recipe.budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources_df.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * scale, capacity.cast("double"))
            )
        scale = next_scale


def _assign_source_ranges(sources_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each source with a positive quota a global block range and a token range covering its required epochs."""
    quotas_df = (
        sources_df.selectExpr(
            "source", "source_size", "CAST(round(target) AS BIGINT) AS quota"
        )
        .filter("quota > 0")
        .selectExpr(
            "*",
            f"(quota - 1) div {block_size} + 1 AS blocks",
            "(quota - 1) div source_size + 1 AS epochs",
        )
    )
    blocks = F.col("blocks")
    tokens = F.col("epochs") * F.col("source_size")
    ranges_df = scan_in_ranges(
        quotas_df,
        [],
        ["source"],
        end_block=running_sum(blocks),
        end_token=running_sum(tokens),
    )
    start_cols = {
        "first_block": F.col("end_block") - blocks,
        "first_token": F.col("end_token") - tokens,
    }
    return store(
        ranges_df.withColumns(start_cols).select(
            "source", "quota", "epochs", "end_block", *start_cols
        )
    )


def van_der_corput(slot_col: str, num_slots: int) -> Column:
    """Return the rank of a slot's van der Corput point among all slots, mapping the point to ``[0, num_slots)``.

    A point is the bit reversal of the slot number. Another slot therefore has a smaller point if, at one of
    this slot's set bits, it has a 0 and all lower bits match. The ranks form a permutation of the slots,
    so every source gets exactly its allocated number of slots.
    """
    rank_terms = [
        f"if({slot_col} & {1 << bit}L = 0, 0L, ({num_slots + (2 << bit) - 1}L - {slot_col} % {1 << bit}L) div {2 << bit}L)"
        for bit in range(max(num_slots - 1, 1).bit_length())
    ]
    return F.expr(" + ".join(rank_terms))


def _schedule_blocks(ranges_df: DataFrame) -> DataFrame:
    """Map each ``slot`` to a ``block``: the source's first block plus the slot's rank among that source's slots."""
    spark = ranges_df.sparkSession
    num_sources, num_slots = ranges_df.select(
        F.count("*"), F.zeroifnull(F.max("end_block"))
    ).first()
    # Bin the range join by stripe. Stripes outnumber sources, so each point is compared with only a few sources.
    width = (
        num_slots
        // max(num_sources, _STRIPES_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    stripe_expr = f"explode(sequence(first_block div {width}, (end_block - 1) div {width})) AS stripe"
    points_df = spark.range(num_slots).select(
        F.col("id").alias("slot"), van_der_corput("id", num_slots).alias("point")
    )
    assigned_df = (
        points_df.selectExpr("*", f"point div {width} AS stripe")
        .join(ranges_df.selectExpr("first_block", "end_block", stripe_expr), "stripe")
        .filter("point >= first_block AND point < end_block")
    )
    sort_cols = ["first_block", "slot"]
    return number_rows(
        assigned_df.select(sort_cols), sort_cols, "block", start=0, in_order=False
    ).rows.select("block", "slot")


def _split_into_blocks(
    metadata_df: DataFrame, ranges_df: DataFrame, recipe: Recipe
) -> DataFrame:
    """Split documents into chunks at ``block`` boundaries. Each source's last block is truncated at its quota."""
    joined_df = _join_sources(metadata_df.filter("size > 0"), ranges_df)
    epochs_df = joined_df.selectExpr("*", "explode(sequence(0, epochs - 1)) AS epoch")
    shuffled_df = epochs_df.withColumn(
        "ticket", F.xxhash64(F.lit(recipe.seed), "epoch", "locator")
    )
    sort_cols = ["first_block", "epoch", "ticket", "size", "row_id"]
    cumulative_df = scan_in_ranges(
        shuffled_df.drop("epochs", "end_block"),
        [],
        sort_cols,
        total=running_sum(F.col("size")),
    )
    block_size = recipe.block_size
    return (
        cumulative_df.selectExpr(
            "*",
            "total - size - first_token AS start",
            "least(total - first_token, quota) AS end",
        )
        .filter("start < end")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_size}, (end - 1) div {block_size})) AS own_block",
        )
        .selectExpr(
            *metadata_df.drop("size").columns,
            "epoch",
            "first_block + own_block AS block",
            f"greatest(start - own_block * {block_size}, 0) AS block_offset",
            f"greatest(own_block * {block_size} - start, 0) AS doc_offset",
            f"least(end, (own_block + 1) * {block_size}) - greatest(start, own_block * {block_size}) AS length",
        )
    )


def mix_sources(docs_df: DataFrame, recipe: Recipe, size: Column | None = None) -> Mix:
    """Plan a mix of documents by their ``source`` column. ``size`` is the token count and defaults to the word count.

    Each source contributes its target, rounded to a whole token, and finishes one epoch before starting the next.
    Null is treated as a separate source. Null or negative weights and sizes are treated as 0, and documents of
    size 0 are not assigned to a block. Every row counts as a document, including duplicates and rows without an id.
    The result is deterministic for the same rows and seed, regardless of partitioning. No text is shuffled.
    """
    token_count = F.greatest(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    )
    sizes_df = docs_df.select(
        locator("source").alias("locator"), "source", token_count.alias("size")
    )
    metadata_df = store(sizes_df.withColumn("row_id", F.monotonically_increasing_id()))
    sources_df = _allocate_budget(metadata_df, recipe)
    ranges_df = _assign_source_ranges(sources_df, recipe.block_size)
    pieces_df = (
        _split_into_blocks(metadata_df, ranges_df, recipe)
        .join(_schedule_blocks(ranges_df), "block")
        .drop("block")
    )
    return Mix(metadata_df, sources_df, pieces_df)


def sampled_token_counts(mix: Mix) -> DataFrame:
    """Return each document's sampled token count across all epochs (``taken``), with its source's size and target."""
    counts_df = mix.pieces.groupBy("row_id").agg(F.sum("length").alias("taken"))
    joined_df = _join_sources(mix.documents, mix.sources).join(
        counts_df, "row_id", "left"
    )
    return joined_df.selectExpr(
        "locator.doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0L) AS taken",
        "source",
    )


def mixed_documents(
    docs_df: DataFrame, recipe: Recipe, size: Column | None = None
) -> DataFrame:
    """Return each input row unchanged, once for every time the mix samples it.

    A document that crosses its source's quota is returned in full. Rows with the same id, text and source
    are treated as interchangeable.
    """
    samples_df = store(
        mix_sources(docs_df, recipe, size)
        .pieces.filter("doc_offset = 0")
        .select("locator", "row_id")
    )
    deduplicated_df = docs_df.select(
        locator("source").alias("locator"), row_struct(docs_df).alias("row")
    ).dropDuplicates(["locator"])
    return lookup_join(
        samples_df, deduplicated_df, ["locator"], spread_by="row_id", how="inner"
    ).select("row.*")
