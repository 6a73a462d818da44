"""Group near-duplicate documents using min-max hash LSH and exact verification on full shingle sets.

1. Compute a signature for every text in one pass. Documents with identical sets collapse into one node.
2. Nodes that match in a band share a bucket. Buckets with the same minimum node (the leader) form a
   candidate group, so every candidate pair shares a group without the pairs being materialized.
3. Tasks compare the full sets within a candidate group and emit one link per node that they connect.
4. Groups too large for one task are split into tiles. After finding the links within tiles, only nodes
   outside the group's main component are compared across tiles, and only if they share enough shingles
   with other components to form a new link.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.llm.arrays import as_binary, splitmix64_finalize, slices
from vouchguard.llm.columns import locator, row_struct, sanitize_text
from vouchguard.llm.shingles import (
    band_keys,
    min_max_signatures,
    pairwise_intersection_sizes,
    shingle_sets,
)
from vouchguard.operators.graphs import connected_components
from vouchguard.operators.joins import lookup_join
from vouchguard.workspace import Materializer, scratch, store

_SIGNED = "n_shingles long, set_key binary, bands array<long>"

# Number of tiles used for a group that would exactly fill one tile.
_SPREAD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``. The
    band count gives a pair at the threshold a false negative rate of about ``miss_rate``; more similar
    pairs are missed far less often. A tile holds up to about ``tile_size`` nodes, or fewer if their sets
    exceed that size. ``tile_size`` bounds task memory and does not affect the result.
    """

    words_per_shingle: int = 5
    percent: int = 80
    miss_rate: float = 1e-7
    permutations_per_band: int = 3
    tile_size: int = 1024
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each permutation contributes two values to a band."""
        match_probability = (self.percent / 100) ** (2 * self.permutations_per_band)
        return (
            1
            if match_probability == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-match_probability))
        )


def _compute_slice_signatures(
    likeness: SimilarityConfig, texts: pa.Array
) -> pa.StructArray:
    sets = shingle_sets(texts, likeness.words_per_shingle)
    signatures = min_max_signatures(
        sets, likeness.bands * likeness.permutations_per_band, likeness.seed
    )
    set_keys = np.stack(
        [
            sets.fold(np.add, sets.hashes),
            sets.fold(np.add, splitmix64_finalize(sets.hashes)),
        ],
        axis=1,
    )
    row_offsets = np.arange(len(texts) + 1)
    fields = {
        "n_shingles": np.diff(sets.offsets),
        "set_key": as_binary(set_keys.ravel(), 2 * row_offsets).cast(pa.binary()),
        "bands": pa.ListArray.from_arrays(
            likeness.bands * row_offsets, band_keys(signatures, likeness.bands).ravel()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``locator``, shingle count, 128-bit ``set_key`` and LSH keys in ``bands``."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_slice_signatures(likeness, texts[chunk])
                for chunk in slices(texts)
            ]
        )

    return docs.select(
        locator().alias("locator"),
        F.inline(F.array(F.arrow_udf(hash_batch, _SIGNED)(sanitize_text()))),
    )


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with the ``locator`` of its first document."""
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("locator").alias("locator"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _tile_count(tile_share: Column) -> Column:
    """Return enough tiles to hold a group, adding extra tiles for medium-sized groups to avoid stragglers."""
    return F.ceil(F.greatest(tile_share, _SPREAD * F.sqrt(tile_share)))


def _candidate_groups(
    nodes: DataFrame, tile_size: int, keep: Materializer
) -> DataFrame:
    """Return one row per ``node`` and bucket ``leader``, with set size, tile ``share`` and the group's ``tiles``."""
    buckets = nodes.select(F.explode("bands").alias("bucket"), "node")
    leaders = (
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"))
        .filter(F.count("*") > 1)
    )
    with_leaders = lookup_join(
        buckets, keep(leaders), ["bucket"], spread_by="node", how="inner"
    )
    shares = nodes.selectExpr(
        "node",
        "n_shingles",
        f"greatest(n_shingles, {tile_size}) / {tile_size**2} AS share",
    )
    members = keep(
        with_leaders.select("leader", "node").distinct().join(shares, "node")
    )
    tile_counts = (
        members.groupBy("leader")
        .agg(_tile_count(F.sum("share")).alias("tiles"))
        .filter("tiles > 1")
    )
    return keep(
        lookup_join(members, keep(tile_counts), ["leader"], spread_by="node").fillna(
            {"tiles": 1}
        )
    )


def _candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's ``text``, which is half the size of its shingle set. Deduplicate before joining."""
    deduplicated = docs.select(locator().alias("locator"), "text").dropDuplicates(
        ["locator"]
    )
    return deduplicated.join(candidates, "locator").select(
        "node", sanitize_text().alias("text")
    )


def _link_verified_nodes(likeness: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Link each node to the smallest node in its connected component, using exact Jaccard similarity."""
    members = members.sort_by("node")
    sets = shingle_sets(members["text"].combine_chunks(), likeness.words_per_shingle)
    sizes = np.diff(sets.offsets)
    intersections = pairwise_intersection_sizes(sets)
    is_linked = 100 * intersections >= likeness.percent * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.full(len(sizes), -1)
    for start in range(len(sizes)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(is_linked[frontier].any(axis=0) & (roots < 0))
    nodes = members["node"].to_numpy()
    return pa.table({"src": nodes, "dst": nodes[roots]}).filter(nodes != nodes[roots])


def _verify_candidates(groups: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return verified links between nodes with the same ``leader`` and ``cell``."""
    cells = groups.select("leader", "cell", "node", "text").groupBy("leader", "cell")
    return cells.applyInArrow(
        lambda members: _link_verified_nodes(likeness, members), "src long, dst long"
    )


def _links_within_tiles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find links within tiles. The leader is replicated to every tile to connect its near duplicates in one pass."""
    cells_sql = "if(node = leader, sequence(0L, tiles - 1), array(pmod(xxhash64(leader, node), tiles)))"
    return _verify_candidates(
        members.join(texts, "node").withColumn("cell", F.explode(F.expr(cells_sql))),
        likeness,
    )


def _cross_component_overlaps(
    texts: DataFrame, words_per_shingle: int, keep: Materializer
) -> DataFrame:
    """Count each node's shingles that also occur in another ``component``, omitting nodes with no ``overlap``."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        chunks = (
            shingle_sets(texts[chunk], words_per_shingle) for chunk in slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(sets.offsets, sets.hashes.view(np.int64))
                for sets in chunks
            ]
        )

    shingle = F.explode(F.arrow_udf(hash_shingles, "array<long>")("text")).alias(
        "shingle"
    )
    shingles = keep(texts.select("node", "component", shingle))
    shared = lookup_join(
        shingles,
        keep(_multi_component_keys(shingles, "shingle")),
        ["shingle"],
        spread_by="node",
        how="left_semi",
    )
    return shared.groupBy("node").agg(F.count("*").alias("overlap"))


def _multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one ``component``."""
    flagged_keys = df.groupBy(key).agg(
        F.expr("min(component) < max(component) AS is_divided")
    )
    return flagged_keys.filter("is_divided").select(key)


def _unresolved_members(
    members: DataFrame, components: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the members of candidate groups that still span multiple components, each with its ``component``."""
    labeled = keep(
        members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    return keep(
        lookup_join(
            labeled,
            keep(_multi_component_keys(labeled, "leader")),
            ["leader"],
            spread_by="node",
            how="left_semi",
        )
    )


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Drop members that cannot link to another component, such as pages that only share a template.

    A shingle unique to one component cannot be in a cross-component intersection, even if many revisions
    of a page contain it. A node's similarity is therefore bounded by a match that has all its remaining
    shingles and the group's smallest set size. Nodes whose upper bound is below the threshold are pruned.
    """
    labeled_texts = texts.join(members.select("node", "component").distinct(), "node")
    with_overlap = members.join(
        _cross_component_overlaps(labeled_texts, likeness.words_per_shingle, keep),
        "node",
    )
    candidates = keep(
        with_overlap.filter(f"100 * overlap >= {likeness.percent} * n_shingles")
    )
    min_sizes = keep(
        candidates.groupBy("leader").agg(F.min("n_shingles").alias("smallest"))
    )
    with_min_size = lookup_join(
        candidates, min_sizes, ["leader"], spread_by="node", how="inner"
    )
    linkable = with_min_size.filter(
        f"100 * overlap >= {likeness.percent} * (n_shingles + smallest - overlap)"
    )
    return keep(linkable.select(members.columns))


def _links_between_tiles(
    placed: DataFrame, texts: DataFrame, likeness: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Compare nodes outside a candidate group's main component with all other nodes in the group.

    They fill the first ``stray_tiles`` tiles, the main component the rest. A cell pairs one of their tiles with any tile.
    """
    component_shares = placed.groupBy("leader", "component").agg(
        F.sum("share").alias("share")
    )
    layouts = component_shares.groupBy("leader").agg(
        F.expr("max_by(component, share) AS main"),
        _tile_count(F.sum("share") - F.max("share")).alias("stray_tiles"),
        _tile_count(F.max("share")).alias("main_tiles"),
    )
    tiled = lookup_join(
        placed,
        keep(layouts.filter("stray_tiles > 0")),
        ["leader"],
        spread_by="node",
        how="inner",
    )
    tile_sql = "if(component = main, stray_tiles + pmod(xxhash64(node), main_tiles), pmod(xxhash64(node), stray_tiles))"
    other_tiles_sql = (
        "sequence(0L, stray_tiles + if(component = main, 0, main_tiles) - 1)"
    )
    cells = tiled.selectExpr(
        "leader",
        "node",
        "component",
        f"{tile_sql} AS tile",
        f"explode({other_tiles_sql}) AS other",
    )
    cell_texts = cells.withColumn("cell", F.sort_array(F.array("tile", "other"))).join(
        texts, "node"
    )
    return _verify_candidates(
        cell_texts.withColumn("node", F.col("component")), likeness
    )


def _assign_canonical_documents(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each row's ``locator`` and ``n_shingles``, with its group's smallest locator as ``first``."""
    with scratch(docs.sparkSession) as keep:
        signatures = keep(_compute_signatures(docs, likeness))
        nodes = keep(_distinct_sets(signatures))
        members = _candidate_groups(nodes, likeness.tile_size, keep)
        candidates = keep(
            nodes.select("node", "locator").join(members, "node", "left_semi")
        )
        texts = keep(_candidate_texts(docs, candidates))
        components = connected_components(_links_within_tiles(members, texts, likeness))
        multi_tile = members.filter("tiles > 1")
        if (
            not multi_tile.isEmpty()
            and not (
                unresolved := _unresolved_members(multi_tile, components, keep)
            ).isEmpty()
        ):
            cross_tile_links = _links_between_tiles(
                _prune_unlinkable_members(unresolved, texts, likeness, keep),
                texts,
                likeness,
                keep,
            )
            components = connected_components(
                components.toDF("src", "dst").unionByName(cross_tile_links)
            )

        grouped = nodes.join(components, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        grouped = keep(
            grouped.selectExpr(
                "set_key", "locator", "coalesce(component, node) AS component"
            )
        )
        canonical = grouped.groupBy("component").agg(F.min("locator").alias("first"))
        canonical_by_set = keep(
            lookup_join(grouped, canonical, ["component"], spread_by="set_key").select(
                "set_key", "first"
            )
        )
        assigned = lookup_join(
            signatures.drop("bands"), canonical_by_set, ["set_key"], spread_by="locator"
        )
        return store(
            assigned.selectExpr(
                "locator", "n_shingles", "coalesce(first, locator) AS first"
            )
        )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    Null texts and texts without words have empty shingle sets and never match. Null ids sort last.
    Rows that share an id are evaluated by their own text; only one text is kept per group, and duplicate
    rows get the same result. Other columns are ignored.
    """
    return _assign_canonical_documents(docs, likeness).selectExpr(
        "locator.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "locator = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows that :func:`near_duplicate_groups` keeps, deduplicated by id and text."""
    duplicates = (
        _assign_canonical_documents(docs, likeness)
        .filter("locator != first")
        .select("locator")
        .distinct()
    )
    deduplicated = docs.select(
        row_struct(docs).alias("row"), locator().alias("locator")
    ).dropDuplicates(["locator"])
    return deduplicated.join(duplicates, "locator", "left_anti").select("row.*")
