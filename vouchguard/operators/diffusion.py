"""Score propagation over a bipartite node-item graph, without generating node pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchguard.operators.joins import choose_join_strategy, lookup_join
from vouchguard.operators.skew import reusable
from vouchguard.workspace import Materializer, scratch, store

# Passes within one query plan reuse the edge shuffles. Materializing scores between plans truncates the lineage.
_PASSES_PER_PLAN = 4


def propagate_scores(
    scores_df: DataFrame, edges_df: DataFrame, passes: int, own_weight: float
) -> DataFrame:
    """Add a ``score`` column by propagating ``own_score`` over distinct (``node``, ``item``) edges.

    Each pass assigns every item the mean score of its nodes, then sets each node's score to a weighted
    average of its ``own_score`` and the mean over its items.
    """
    with scratch(edges_df.sparkSession) as materialize:
        nodes_df, weighted_df = _compact_graph(
            scores_df, reusable(edges_df, materialize), materialize
        )
        current_df = nodes_df.selectExpr("node_no", "own_score AS score")
        join_scores = choose_join_strategy(
            weighted_df, current_df, ["node_no"], spread_by="item_no"
        )
        # One row per edge is an upper bound on the size of the item means table.
        join_means = choose_join_strategy(
            weighted_df,
            weighted_df.select("item_no", "own_score"),
            ["item_no"],
            spread_by="node_no",
        )
        score_expr = own_weight * F.max("own_score") + (1 - own_weight) * F.expr(
            "sum(items * mean) / sum(items)"
        )
        for iteration in range(passes):
            if iteration and iteration % _PASSES_PER_PLAN == 0:
                current_df = materialize(current_df)
            item_means_df = (
                join_scores(weighted_df, current_df)
                .groupBy("item_no")
                .agg(F.avg("score").alias("mean"))
            )
            current_df = (
                join_means(weighted_df, item_means_df)
                .groupBy("node_no")
                .agg(score_expr.alias("score"))
            )
        propagated_df = nodes_df.join(current_df, "node_no").select("node", "score")
        return store(
            scores_df.join(propagated_df, "node", "left").withColumn(
                "score", F.coalesce("score", "own_score")
            )
        )


def _compact_graph(
    scores_df: DataFrame, edges_df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes whose scores can change and their edges, replacing wide keys with numeric surrogate keys.

    Nodes with no shared items are dropped. A node's unshared items are all equivalent, so they are
    collapsed into a single edge whose ``items`` weight is their count.
    """
    surrogate_key = F.monotonically_increasing_id()
    shared_items_df = materialize(
        edges_df.groupBy("item")
        .count()
        .filter("count > 1")
        .select("item", surrogate_key.alias("item_no"))
    )
    collapsed_df = materialize(
        lookup_join(edges_df, shared_items_df, ["item"], spread_by="node")
        .groupBy("node", "item_no")
        .agg(F.count("*").alias("items"))
    )
    connected_df = collapsed_df.filter("item_no IS NOT NULL").select("node").distinct()
    nodes_df = materialize(
        scores_df.join(connected_df, "node").select(
            "node", "own_score", surrogate_key.alias("node_no")
        )
    )
    weighted_df = lookup_join(
        collapsed_df, nodes_df, ["node"], spread_by="item_no", how="inner"
    ).selectExpr(
        "node_no", "own_score", "items", "coalesce(item_no, -1 - node_no) AS item_no"
    )
    return nodes_df, materialize(weighted_df)
