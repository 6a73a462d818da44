"""Unsupervised clustering and anomaly detection on referrer behaviour."""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.plans.verdicts import (
    is_invalid,
    is_successful,
    load_with_verdicts,
    get_rule_condition,
)
from vouchguard.registry import job
from vouchguard.sources.tables import create_literal_df, write_table
from vouchguard.workspace import resolve_output_path, run_concurrently, store

FEATURES = ("log_referrals", "success_share", "reward_share", "invalid_share")

# Variances below this threshold are floating-point noise, given that the features are of order 1.
_NO_VARIANCE = 1e-14
_KMEANS_STARTS = 3


def load_behaviour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per referrer with the ``referrals`` count and the ``FEATURES`` columns."""
    share_conditions = {
        "success_share": is_successful(),
        "reward_share": get_rule_condition("reward"),
        "invalid_share": is_invalid(),
    }
    referral_count = F.count("*")
    return store(
        load_with_verdicts(spark, input_dir)
        .filter("referrer_id IS NOT NULL")
        .groupBy("referrer_id")
        .agg(
            referral_count.alias("referrals"),
            F.log(referral_count).alias("log_referrals"),
            *(
                (F.count_if(condition) / referral_count).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
    )


def _moments(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    means, covariances = df.agg(
        F.array(*(F.expr(f"nvl(avg({name}), 0)") for name in features)),
        F.array(
            *(
                F.expr(f"nvl(covar_pop({a}, {b}), 0)")
                for a, b in product(features, repeat=2)
            )
        ),
    ).first()
    return np.array(means), np.reshape(covariances, (len(features), len(features)))


def _projection(
    features: Sequence[str], means: np.ndarray, weights: np.ndarray
) -> Column:
    terms = zip(features, means.tolist(), weights.tolist(), strict=True)
    return F.expr(
        " + ".join(
            f"({name} - {mean!r}D) * {weight!r}D" for name, mean, weight in terms
        )
    )


def squared_mahalanobis(df: DataFrame, features: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance from the mean, ignoring zero-variance directions."""
    means, covariance = _moments(df, features)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = _NO_VARIANCE * max(variances.max(), 1)
    whitening = [
        axis / np.sqrt(variance)
        for variance, axis in zip(variances, axes.T, strict=True)
        if variance > tolerance
    ]
    return sum(
        (_projection(features, means, axis) ** 2 for axis in whitening), F.lit(0.0)
    )


def segment(
    df: DataFrame, features: Sequence[str], k: int, output_path: str
) -> DataFrame:
    """Add a ``segment`` column using k-means on standardised features, and save the scaling and centroids.

    Identical feature vectors are deduplicated and weighted by count. The lowest-cost model across seeds is used.
    """
    spark = df.sparkSession
    means, covariance = _moments(df, features)
    scale_factors = np.array(
        [
            variance**-0.5 if variance > _NO_VARIANCE else 0.0
            for variance in covariance.diagonal()
        ]
    )
    scaled_features = array_to_vector(
        F.array(
            *(_projection(features, means, axis) for axis in np.diag(scale_factors))
        )
    )
    train_df = store(
        df.groupBy(*features).count().select(scaled_features.alias("features"), "count")
    )
    if train_df.isEmpty():
        return df.withColumn("segment", F.lit(0))

    # Use the row solver: Spark's block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=k,
        weightCol="count",
        predictionCol="segment",
        solver="row",
        initSteps=k,
        maxIter=100,
        tol=1e-3,
    )
    models = run_concurrently(
        spark,
        [
            partial(kmeans.fit, train_df, {kmeans.seed: seed})
            for seed in range(_KMEANS_STARTS)
        ],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = np.transpose(best_model.clusterCenters())
    model_rows = zip(
        features,
        means.tolist(),
        scale_factors.tolist(),
        centroids.tolist(),
        strict=True,
    )
    schema = (
        "feature string, mean double, scale_factor double, scaled_centres array<double>"
    )
    write_table(create_literal_df(spark, model_rows, schema), output_path)
    return best_model.transform(df.withColumn("features", scaled_features)).drop(
        "features"
    )


@job
def learn_referrer_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster referrers by activity, success, rewards and invalid referrals.

    Feature scaling parameters and cluster centroids are written to ``<output_dir>/referrer_segments``.
    """
    output_path = resolve_output_path(spark, output_dir, "referrer_segments")
    return segment(
        load_behaviour(spark, input_dir).drop("referrals"),
        FEATURES,
        segments,
        output_path,
    )


@job
def referrer_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each referrer's anomaly score as the squared Mahalanobis distance from the mean behaviour."""
    behaviour_df = load_behaviour(spark, input_dir)
    return behaviour_df.select(
        "referrer_id",
        "referrals",
        squared_mahalanobis(behaviour_df, FEATURES).alias("anomaly_score"),
    )
