"""Connected components and root finding, in a number of iterations logarithmic in the path length.

Each iteration is materialized in the shared folder, which truncates its lineage and gives the next
one size statistics. All joins are lookup joins, so a high-degree node is salted like any hot key. Loops
run to convergence with no iteration limit. Edges have the non-null columns ``src`` and ``dst``.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.operators.joins import lookup_join, union_all
from vouchguard.operators.skew import is_broadcastable, reusable
from vouchguard.workspace import Materializer, scratch, store

_OPPOSITE_ENDPOINT = {"src": "dst", "dst": "src"}

# Broadcast joins need no shuffle, so an iteration over a small table runs several steps.
_BROADCAST_STEPS = 7

# Reusing a random order across iterations fully contracts star graphs; a new order would only halve them.
_PASSES_PER_ORDER = 3

# Trimming continues while it removes at least this fraction of the edges.
_MIN_TRIM_FRACTION = 0.25


def _random_priority(node_col: str, seed: int) -> Column:
    """Return a pseudo-random, unique sort key per node, so that no node numbering causes slow convergence."""
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("ticket"), F.col(node_col).alias("node")
    )


def _label_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of nodes and their labels."""
    labelled = edges
    for endpoint, opposite in _OPPOSITE_ENDPOINT.items():
        endpoint_labels = labels.toDF(endpoint, f"{endpoint}_label")
        labelled = lookup_join(
            labelled,
            endpoint_labels,
            [endpoint],
            spread_by=opposite,
            how="inner",
            key_source=edges,
        )
    return labelled


def _steps_per_pass(df: DataFrame) -> int:
    return _BROADCAST_STEPS if is_broadcastable(df) else 1


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Group by all columns but ``node`` and link each node to its group's smallest, skipping single-node groups."""
    group_cols = memberships.drop("node").columns
    deduped = reusable(memberships.distinct())
    hubs = (
        deduped.groupBy(*group_cols)
        .agg(F.min("node").alias("dst"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return lookup_join(
        deduped, hubs, group_cols, spread_by="node", how="inner"
    ).selectExpr("node AS src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the minimum of
    itself and its neighbours under a random order, which shrinks the graph by a constant factor. The
    resulting mappings are then composed in reverse order.
    """
    with scratch(edges.sparkSession) as materialize:
        edges = materialize(_to_undirected(edges, "src", "dst"))
        leader_maps = []
        while not edges.isEmpty():
            leader_maps.append(
                _choose_leaders(
                    edges, len(leader_maps) // _PASSES_PER_ORDER, materialize
                )
            )
            edges = materialize(
                _to_undirected(
                    _label_endpoints(edges, leader_maps[-1]), "src_label", "dst_label"
                )
            )
        components = leader_maps.pop() if leader_maps else edges
        while leader_maps:
            components = _compress_paths(leader_maps.pop(), components)
            components = materialize(components) if leader_maps else components
        return store(components.toDF("node", "component"))


def _to_undirected(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    normalized = edges.select(
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    )
    return normalized.filter("src != dst").distinct()


def _choose_leaders(
    edges: DataFrame, seed: int, materialize: Materializer
) -> DataFrame:
    """Map each ``node`` to the ``leader`` that it merges into."""
    leaders = materialize(
        edges.withColumn(
            "first",
            F.least(_random_priority("src", seed), _random_priority("dst", seed)),
        )
        .select(F.explode(F.array("src", "dst")).alias("node"), "first")
        .groupBy("node")
        .agg(F.min("first")["node"].alias("leader"))
    )
    compressed = leaders
    for _ in range(_steps_per_pass(leaders)):
        compressed = _compress_paths(compressed, leaders)
    return materialize(compressed)


def _compress_paths(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's own leader, if it has one."""
    joined = lookup_join(
        nodes, leaders.toDF("leader", "next"), ["leader"], spread_by="node"
    )
    return joined.selectExpr("node", "coalesce(next, leader) AS leader")


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following ``parent``, which must be a node or null.

    Both are null for nodes that lead into a cycle. Uses pointer jumping: in each iteration a node
    advances to its ancestor's ancestor, so the distance covered at least doubles. If an iteration
    resolves no new nodes, the remaining nodes have no root.
    """
    with scratch(parents.sparkSession) as materialize:
        current = materialize(
            parents.selectExpr(
                "node",
                "parent",
                "coalesce(parent, node) AS ancestor",
                "if(parent IS NULL, 0L, 1L) AS depth",
                "parent IS NULL AS is_rooted",
            )
        )
        resolved_dfs = []
        while current.selectExpr("any(is_rooted) AND NOT every(is_rooted)").first()[0]:
            all_nodes = union_all([*resolved_dfs, current])
            ancestor_lookup = all_nodes.selectExpr(
                "node AS ancestor", "struct(ancestor, depth, is_rooted) AS ahead"
            )
            resolved_dfs.append(current.filter("is_rooted"))
            unresolved = current.filter("NOT is_rooted")
            for _ in range(_steps_per_pass(ancestor_lookup)):
                unresolved = lookup_join(
                    unresolved, ancestor_lookup, ["ancestor"], spread_by="node"
                ).selectExpr(
                    "node",
                    "parent",
                    "ahead.ancestor",
                    "depth + ahead.depth AS depth",
                    "ahead.is_rooted",
                )
            current = materialize(unresolved)
        result_exprs = (
            "if(is_rooted, ancestor, NULL) AS root",
            "if(is_rooted, depth, NULL) AS depth",
        )
        return store(
            union_all([*resolved_dfs, current]).selectExpr(
                "node", "parent", *result_exprs
            )
        )


def strong_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a multi-node cycle with a representative of its strongly connected ``component``.

    After trimming sources and sinks, each node is labelled with its minimum upstream and downstream
    nodes under a random order. If the two are equal, they identify its component. All nodes in a
    component share both labels, so edges between differently labelled nodes are removed. The next
    iteration processes the resulting subgraphs in parallel.
    """
    with scratch(edges.sparkSession) as materialize:
        edges = edges.select("src", "dst").filter("src != dst").distinct()
        component_dfs = []
        for seed in count():
            edges, edge_count = _trim_sources_and_sinks(materialize(edges), materialize)
            if not edge_count:
                return store(
                    union_all([*component_dfs, edges.toDF("node", "component")])
                )
            same_label_edges = materialize(
                _label_endpoints(
                    edges, _propagate_min_labels(edges, seed, materialize)
                ).filter("src_label = dst_label")
            )
            is_resolved = F.expr("src_label.upstream = src_label.downstream")
            resolved = same_label_edges.filter(is_resolved).selectExpr(
                "src AS node", "src_label.upstream AS component"
            )
            component_dfs.append(resolved.distinct())
            edges = same_label_edges.filter(~is_resolved).select("src", "dst")


def _trim_sources_and_sinks(
    edges: DataFrame, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Drop the edges of source and sink nodes until an iteration removes less than ``_MIN_TRIM_FRACTION``.

    Returns the remaining edges and their count.
    """
    edge_count = edges.count()
    while edge_count:
        trimmed = edges
        for endpoint, opposite in _OPPOSITE_ENDPOINT.items():
            opposite_nodes = edges.select(F.col(opposite).alias(endpoint)).distinct()
            trimmed = lookup_join(
                trimmed,
                opposite_nodes,
                [endpoint],
                spread_by=opposite,
                how="left_semi",
                key_source=edges,
            )
        edges = materialize(trimmed.select("src", "dst"))
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count > previous_count * (1 - _MIN_TRIM_FRACTION):
            break
    return edges, edge_count


def _propagate_min_labels(
    edges: DataFrame, seed: int, materialize: Materializer
) -> DataFrame:
    """Label each node with a struct of its minimum ``upstream`` and ``downstream`` nodes, itself included.

    Nodes are compared by random priority, and labels propagate in both directions at once. Each node also
    reads the label of the node that its own label points to, so an update reaches all such nodes in one iteration.
    """
    bidirectional = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (is_forward, sender, node)"
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    directions = F.explode(F.lit([True, False])).alias("is_forward")
    labels = materialize(
        nodes.select(directions, "node", _random_priority("node", seed).alias("label"))
    )
    while True:
        message_edges = bidirectional.unionByName(
            labels.selectExpr("is_forward", "label.node AS sender", "node")
        )
        sender_labels = labels.selectExpr("is_forward", "node AS sender", "label")
        messages = lookup_join(
            message_edges, sender_labels, ["is_forward", "sender"], spread_by="node"
        )
        labels = materialize(
            union_all([messages, labels.withColumn("held", F.col("label"))])
            .groupBy("is_forward", "node")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") != F.min("held")).alias("has_changed"),
            )
        )
        if labels.filter("has_changed").isEmpty():
            break
    upstream = F.expr("max(label.node) FILTER (WHERE is_forward) AS upstream")
    downstream = F.expr("max(label.node) FILTER (WHERE NOT is_forward) AS downstream")
    return (
        labels.groupBy("node")
        .agg(upstream, downstream)
        .selectExpr("node", "struct(upstream, downstream) AS label")
    )
