"""Fraud scoring model trained on labels from staff reviews."""

import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.learning.evidence import EVIDENCE, HELD_OUT_FROM, load_evidence
from vouchguard.learning.models import fit_and_save, report_model_metrics
from vouchguard.registry import job
from vouchguard.workspace import resolve_output_path

log = logging.getLogger(__name__)

# Sentinel below every real value, so a tree split can isolate missing features.
_MISSING = -1e18

# Each task sends histograms for every node in the forest, so it needs this many rows to justify the overhead.
_LABELS_PER_TASK = 25_000


@job
def learn_fraud_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Assign each referral a fraud score from 0 to 1 to catch abuse that the fixed rules miss.

    Trains a random forest on review findings made before ``held_out_from``. The model is saved to
    ``<output_dir>/fraud_score`` along with its evaluation metrics on later findings.
    """
    model_dir = resolve_output_path(spark, output_dir, "fraud_score")
    evidence_df = load_evidence(spark, input_dir, held_out_from)
    feature_cols = {
        name: F.coalesce(F.col(name).cast("double"), F.lit(_MISSING))
        for name in EVIDENCE
    }
    features_df = evidence_df.withColumns(
        {**feature_cols, "label": F.col("is_fraud").cast("double")}
    )
    train_df = features_df.filter("split = 'train'")
    num_labels = train_df.count()
    if not num_labels:
        log.warning(
            "No findings before %s to learn from; every fraud score is 0.5",
            held_out_from,
        )
        return features_df.select(
            "referral_id", "split", F.lit(0.5).alias("fraud_score")
        )

    # Regression on 0/1 labels gives the fraud rate per leaf and also handles single-class training data.
    forest = RandomForestRegressor(
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=5,
        seed=0,
        predictionCol="fraud_score",
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=list(EVIDENCE), outputCol="features"), forest]
    )
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducibility.
    num_partitions = num_labels // _LABELS_PER_TASK + 1
    partitioned_df = train_df.repartition(
        num_partitions, "referral_id"
    ).sortWithinPartitions("referral_id")
    scored_df = fit_and_save(pipeline, partitioned_df, f"{model_dir}/model").transform(
        features_df
    )
    report_model_metrics(
        scored_df.filter("split = 'test'"),
        "is_fraud",
        "fraud_score",
        f"{model_dir}/quality",
    )
    return scored_df.select("referral_id", "split", "fraud_score")
