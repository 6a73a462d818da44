"""Referral graph analysis: rings, chains, cycles and suspicion score propagation through shared phones.

People who share a phone or a payment are linked through that value rather than pairwise, so the edge
count stays linear even for a front-desk number with millions of referrals.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.operators.dedupe import keep_top_n
from vouchguard.operators.diffusion import propagate_scores
from vouchguard.operators.graphs import (
    connected_components,
    build_star_edges,
    strong_components,
    find_roots,
)
from vouchguard.operators.joins import lookup_join
from vouchguard.plans.abuse import CHRONOLOGICAL_SORT_KEY
from vouchguard.plans.cleaning import first_member_records
from vouchguard.plans.verdicts import is_invalid, load_with_verdicts
from vouchguard.registry import job
from vouchguard.sources.loading import load_table
from vouchguard.workspace import store


def _load_members(spark: SparkSession, input_dir: str) -> DataFrame:
    records = load_table(spark, input_dir, "user_logs").filter("user_id IS NOT NULL")
    return store(first_member_records(records).select("user_id", "phone_number"))


def _load_member_referrals(
    spark: SparkSession, input_dir: str, members: DataFrame
) -> DataFrame:
    """Load referrals from a member to any member's phone, adding the referrer's phone as ``referrer_phone``."""
    referrals = load_table(spark, input_dir, "user_referrals")
    join = partial(lookup_join, spread_by="referral_id", key_source=referrals)
    # Few referees are members, so apply this selective join first.
    phones = members.selectExpr("phone_number AS referee_phone").distinct()
    referrals_to_members = join(referrals, phones, ["referee_phone"], how="left_semi")
    return join(
        referrals_to_members,
        members.toDF("referrer_id", "referrer_phone"),
        ["referrer_id"],
        how="inner",
    )


@job
def referrer_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each referrer to a ring: a connected component linked by shared referee phones or payments."""
    referrals = load_table(spark, input_dir, "user_referrals").filter(
        "referrer_id IS NOT NULL"
    )
    links = referrals.selectExpr(
        "referrer_id AS node",
        "stack(2, 'phone', referee_phone, 'payment', transaction_id)",
    )
    components = connected_components(build_star_edges(links.dropna())).toDF(
        "referrer_id", "ring"
    )
    referrers = store(
        referrals.groupBy("referrer_id")
        .agg(F.count("*").alias("referrals"))
        .join(components, "referrer_id", "left")
        .withColumn("ring", F.coalesce("ring", "referrer_id"))
    )
    rings = referrers.groupBy("ring").agg(
        F.min("referrer_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("referrals").alias("ring_referrals"),
    )
    return lookup_join(referrers, rings, ["ring"], spread_by="referrer_id").drop(
        "ring", "referrals"
    )


@job
def referral_chain_depth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each member's sponsor (the first other member to refer their phone), chain root and depth.

    Root and depth are null if the sponsor chain reaches a cycle.
    """
    members = _load_members(spark, input_dir)
    sponsor_candidates = (
        _load_member_referrals(spark, input_dir, members)
        .groupBy(F.col("referee_phone").alias("phone_number"), "referrer_id")
        .agg(F.expr(f"min({CHRONOLOGICAL_SORT_KEY}) AS seniority"))
    )
    # A phone's first referrer sponsors all its owners. Keep the second as a fallback to prevent self-sponsorship.
    earliest_referrers = (
        keep_top_n(sponsor_candidates, ["phone_number"], ["seniority"], 2, "place")
        .groupBy("phone_number")
        .agg(
            F.min_by("referrer_id", "place").alias("first"),
            F.max_by("referrer_id", "place").alias("second"),
        )
    )
    sponsors = lookup_join(
        members, earliest_referrers, ["phone_number"], spread_by="user_id"
    ).selectExpr(
        "user_id AS node",
        "coalesce(nullif(first, user_id), nullif(second, user_id)) AS parent",
    )
    return find_roots(sponsors).selectExpr(
        "node AS user_id",
        "parent AS sponsor_id",
        "root AS root_id",
        "CAST(depth AS INT) AS depth",
    )


@job
def referral_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find members in referral cycles, which legitimate sign-ups cannot produce.

    Each referral is an edge from the referrer's phone to the referee's. A cycle consists of the
    members whose referrals fall within one strongly connected component of the phone graph.
    """
    referrals = _load_member_referrals(
        spark, input_dir, _load_members(spark, input_dir)
    )
    edges = store(
        referrals.selectExpr(
            "referrer_id AS user_id", "referrer_phone AS src", "referee_phone AS dst"
        ).distinct()
    )
    components = strong_components(edges)
    labeled_edges = edges
    for endpoint, spread_col in (("src", "dst"), ("dst", "user_id")):
        labeled_edges = lookup_join(
            labeled_edges,
            components.toDF(endpoint, f"{endpoint}_group"),
            [endpoint],
            spread_by=spread_col,
            key_source=edges,
        )
    component_members = store(
        labeled_edges.filter("src = dst OR src_group = dst_group")
        .selectExpr("user_id", "coalesce(src_group, src) AS phones")
        .distinct()
    )
    cycles = component_members.groupBy("phones").agg(
        F.min("user_id").alias("circle_id"), F.count("*").alias("circle_size")
    )
    cycles = cycles.filter("circle_size > 1")
    return lookup_join(
        component_members, cycles, ["phones"], spread_by="user_id", how="inner"
    ).drop("phones")


@job
def suspicion_propagation(
    spark: SparkSession, input_dir: str, passes: int = 10
) -> DataFrame:
    """Propagate each referrer's invalid referral rate to other referrers of the same phones.

    Each pass sets a referrer's suspicion score to the average of their own rate and the mean score of their phones.
    """
    verdicts = load_with_verdicts(spark, input_dir).filter("referrer_id IS NOT NULL")
    invalid_rate = F.avg(is_invalid().cast("int"))
    initial_scores = verdicts.groupBy(F.col("referrer_id").alias("node")).agg(
        invalid_rate.alias("own_score")
    )
    links = load_table(spark, input_dir, "user_referrals").selectExpr(
        "referrer_id AS node", "referee_phone AS item"
    )
    propagated_scores = propagate_scores(
        store(initial_scores), links.dropna().distinct(), passes, own_weight=0.5
    )
    return propagated_scores.selectExpr(
        "node AS referrer_id", "own_score", "score AS suspicion"
    )
