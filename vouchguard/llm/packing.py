"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

A document is split only if it exceeds the maximum sequence length (Ding et al., 2024). Chunks are
sorted by size and assigned to groups round-robin, so each group has the size distribution of the
full corpus and packs as efficiently as the full corpus would.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.llm.columns import word_count
from vouchguard.operators.numbering import number_rows
from vouchguard.workspace import store

# Maps each allowed sequence length to the cost of training on one sequence.
Costs = Mapping[int, float]

_PACKED_SCHEMA = "doc_id long, doc_offset long, n_tokens long, sequence_id long, sequence_offset long, sequence_length long"


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: float = 24_576
) -> Costs:
    """Estimate costs in tokens as a fixed ``overhead`` plus the padded length and a quadratic attention term.

    At length ``attention_parity``, about six times the model's hidden size, the quadratic and linear terms are equal.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


class Packing(NamedTuple):
    """Each item's bin and offset within that bin, and each bin's length."""

    bins: list[int]
    offsets: list[int]
    lengths: list[int]


def best_fit_decreasing(sizes: Sequence[int], costs: Costs) -> Packing:
    """Pack items largest first, each into the bin with the tightest fit. ``sizes`` must be sorted ascending.

    If no bin fits, open one with the lowest cost per token it is expected to hold. That estimate covers
    the item and any smaller items that fit alongside it and exceed the free space in open bins. Finally,
    shrink each bin to the cheapest length that holds its contents.
    """
    prefix_sums = list(accumulate(sizes, initial=0))
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    total_free_space = 0

    def cost_per_token(item: int, length: int) -> float:
        remaining = length - sizes[item]
        filler_tokens = (
            prefix_sums[bisect_right(sizes, remaining, hi=item)] - total_free_space
        )
        return costs[length] / (sizes[item] + min(max(filler_tokens, 0), remaining))

    for item in reversed(range(len(sizes))):
        size = sizes[item]
        if (index := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
            total_free_space -= free_space
        else:
            free_space = min(
                (length for length in costs if length >= size),
                key=partial(cost_per_token, item),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += size
        if free_space - size >= sizes[0]:
            insort(open_bins, (free_space - size, bin_id))
            total_free_space += free_space - size
    return Packing(
        bins,
        offsets,
        [min((n for n in costs if n >= load), key=costs.get) for load in bin_loads],
    )


def _pack_group(
    costs: Costs, n_groups: int, key: tuple[pa.Scalar, ...], chunks: pa.Table
) -> pa.Table:
    chunks = chunks.sort_by("number")
    bins, offsets, lengths = map(
        np.array, best_fit_decreasing(chunks["n_tokens"].to_pylist(), costs)
    )
    sequence_ids = bins * n_groups + key[0].as_py()
    sequence_columns = {
        "sequence_id": sequence_ids,
        "sequence_offset": offsets,
        "sequence_length": lengths[bins],
    }
    return pa.table(
        {name: chunks[name] for name in ("doc_id", "doc_offset", "n_tokens")}
        | sequence_columns
    )


def pack_sequences(
    docs: DataFrame, costs: Costs, size: Column | None = None, group_size: int = 4096
) -> DataFrame:
    """Return one row per chunk, mapping ``n_tokens`` of ``doc_id`` at ``doc_offset`` to a ``sequence_offset``.

    Each sequence has a unique ``sequence_id`` and an allowed ``sequence_length``. ``size`` is the token count
    and defaults to the word count. Every token is packed exactly once. A document with no tokens or a null
    size gets one row with no sequence. Duplicate rows and null ids are packed normally, and other columns
    are ignored. Each task holds ``group_size`` chunks at a time; no text is shuffled.
    """
    max_length = max(costs)
    token_count = F.greatest(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    )
    doc_sizes = docs.select(F.col("doc_id").cast("long"), token_count.alias("size"))
    chunks = store(doc_sizes.withColumn("row_id", F.monotonically_increasing_id()))
    chunks = chunks.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(size - 1, 0L), {max_length}L)) AS doc_offset",
    )
    chunks = chunks.selectExpr(
        "doc_id",
        "doc_offset",
        "row_id",
        f"least(size - doc_offset, {max_length}L) AS n_tokens",
    )

    sort_keys = ["n_tokens", "doc_id", "doc_offset", "row_id"]
    numbered, n_chunks = number_rows(
        chunks.filter("n_tokens > 0"), sort_keys, "number", start=0, in_order=False
    )
    n_groups = max(math.ceil(n_chunks / group_size), 1)
    grouped = (
        numbered.drop("row_id")
        .withColumn("group", F.col("number") % n_groups)
        .groupBy("group")
    )
    packed = grouped.applyInArrow(
        lambda key, group: _pack_group(costs, n_groups, key, group), _PACKED_SCHEMA
    )
    return packed.unionByName(
        chunks.filter("n_tokens = 0").drop("row_id"), allowMissingColumns=True
    )


def packing_summary(packed: DataFrame) -> DataFrame:
    """Return the sequence, token and padding counts for each sequence length in use."""
    sequence_count = F.count_if(F.col("sequence_offset") == 0).alias("sequences")
    by_length = packed.dropna(subset="sequence_id").groupBy("sequence_length")
    totals = by_length.agg(sequence_count, F.sum("n_tokens").alias("tokens"))
    return totals.selectExpr("*", "sequences * sequence_length - tokens AS padding")
