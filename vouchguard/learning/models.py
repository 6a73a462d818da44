"""Model persistence and evaluation helpers shared by the training jobs."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchguard.operators.scans import running_sum, scan_in_ranges
from vouchguard.sources.tables import write_table

log = logging.getLogger(__name__)


def fit_and_save(pipeline: Pipeline, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a pipeline, overwrite any model at ``path``, and return the reloaded model."""
    pipeline.fit(train_df).write().overwrite().save(path)
    return PipelineModel.load(path)


def report_model_metrics(
    scored_df: DataFrame, label: str, score: str, path: str
) -> DataFrame:
    """Write and log evaluation metrics, including ROC AUC, for a score in [0, 1] against a boolean label.

    The AUC is exact, with ties counting as half. Distinct scores are range-partitioned and ranked in parallel.
    """
    score_counts_df = scored_df.groupBy(F.col(score).alias("level")).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
        F.sum(score).alias("total"),
    )
    ranked_df = scan_in_ranges(
        score_counts_df, [], ["level"], negatives_so_far=running_sum(F.col("negatives"))
    )
    metrics_df = ranked_df.withColumn(
        "outranked", F.expr("negatives_so_far - negatives / 2")
    ).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "try_divide(sum(total), sum(positives + negatives)) AS mean_score",
        "try_divide(try_divide(sum(positives * outranked), sum(positives)), sum(negatives)) AS area_under_roc",
    )
    saved_df = write_table(metrics_df, path)
    log.info("Quality of %s on held-out rows: %s", score, saved_df.first().asDict())
    return saved_df
