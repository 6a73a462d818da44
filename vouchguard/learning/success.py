"""Predict a referral's probability of success from the features available when it is created."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import midnight
from vouchguard.learning.evidence import HELD_OUT_FROM
from vouchguard.learning.models import fit_and_save, report_model_metrics
from vouchguard.operators.joins import Lookup, enrich
from vouchguard.plans.enrichment import load_enriched
from vouchguard.plans.verdicts import is_successful
from vouchguard.registry import job
from vouchguard.sources.tables import write_table
from vouchguard.workspace import resolve_output_path, store

log = logging.getLogger(__name__)

_FOLDS = 10

# Weight of the prior, as a pseudo-count of referrals, when smoothing club and referrer success rates.
_CLUB_SMOOTHING = 30
_REFERRER_SMOOTHING = 8

_TARGET_ENCODING_KEYS = ("referrer_homeclub", "referrer_id")
_FEATURES = (
    "referral_source",
    "referral_source_category",
    "is_member",
    "club_odds",
    "referrer_odds",
)


def _out_of_fold_counts(train_df: DataFrame, key: str) -> DataFrame:
    """Count successes and referrals per key, excluding each fold in turn. The last entry includes all folds."""
    count_exprs = (
        f"struct(count_if(fold != {fold} AND is_successful) AS successes, count_if(fold != {fold}) AS referrals)"
        for fold in range(_FOLDS + 1)
    )
    return train_df.groupBy(key).agg(
        F.expr(f"array({', '.join(count_exprs)})").alias(f"{key}_record")
    )


def _smoothed_rate(key: str, prior: Column, weight: int) -> Column:
    counts = F.get(f"{key}_record", "fold")
    return (F.zeroifnull(counts["successes"]) + weight * prior) / (
        F.zeroifnull(counts["referrals"]) + weight
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def load_referrals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load each referral with its creation-time features and current outcome."""
    return load_enriched(
        spark, input_dir, ["user_logs", "lead_log", "user_referral_statuses"]
    ).select(
        "referral_id",
        "referral_at",
        "referral_source",
        "referral_source_category",
        *_TARGET_ENCODING_KEYS,
        F.isnotnull("referrer_record_id").alias("is_member"),
        is_successful().alias("is_successful"),
    )


class SuccessModel:
    """Referral success model saved in one directory: ``totals``, club and referrer counts, and the ``model``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Load a saved model from ``path``."""
        self._folder = path
        self._records = [
            Lookup(spark.read.parquet(f"{path}/{key}_records"), key)
            for key in _TARGET_ENCODING_KEYS
        ]
        num_successes, num_referrals = spark.read.parquet(f"{path}/totals").first()
        self._overall_rate = F.lit((num_successes + 1) / (num_referrals + 2))
        self._has_both_outcomes = 0 < num_successes < num_referrals

    @classmethod
    def fit(cls, referrals_df: DataFrame, path: str) -> "SuccessModel":
        """Train on referrals from :func:`load_referrals`, overwriting any model at ``path``.

        Each training row is target-encoded with out-of-fold counts to prevent target leakage.
        """
        train_df = referrals_df.withColumn(
            "fold", F.pmod(F.hash("referral_id"), F.lit(_FOLDS))
        )
        totals_df = train_df.selectExpr(
            "count_if(is_successful) AS successes", "count(*) AS referrals"
        )
        write_table(totals_df, f"{path}/totals")
        for key in _TARGET_ENCODING_KEYS:
            write_table(_out_of_fold_counts(train_df, key), f"{path}/{key}_records")
        model = cls(referrals_df.sparkSession, path)
        if model._has_both_outcomes:
            features_df = store(
                model._with_odds(train_df).withColumn(
                    "label", F.col("is_successful").cast("double")
                )
            )
            hasher = FeatureHasher(
                inputCols=list(_FEATURES), outputCol="features", numFeatures=1024
            )
            pipeline = Pipeline(
                stages=[hasher, LogisticRegression(regParam=0.01, tol=1e-5)]
            )
            fit_and_save(pipeline, features_df, f"{path}/model")
        else:
            log.warning(
                "The training referrals don't show both outcomes; predicting their overall rate"
            )
        return model

    def score(self, referrals_df: DataFrame) -> DataFrame:
        """Add ``success_probability`` to referrals not seen in training, using only the saved artifacts."""
        if not self._has_both_outcomes:
            return referrals_df.withColumn("success_probability", self._overall_rate)
        features_df = self._with_odds(referrals_df.withColumn("fold", F.lit(_FOLDS)))
        scored_df = PipelineModel.load(f"{self._folder}/model").transform(features_df)
        return scored_df.select(
            *referrals_df.columns,
            vector_to_array("probability")[1].alias("success_probability"),
        )

    def _with_odds(self, referrals_df: DataFrame) -> DataFrame:
        club_rate = _smoothed_rate(
            "referrer_homeclub", self._overall_rate, _CLUB_SMOOTHING
        )
        referrer_rate = _smoothed_rate("referrer_id", club_rate, _REFERRER_SMOOTHING)
        odds_cols = _log_odds(club_rate).alias("club_odds"), _log_odds(
            referrer_rate
        ).alias("referrer_odds")
        return enrich(referrals_df, self._records, fact_key="referral_id").select(
            *referrals_df.columns, *odds_cols
        )


@job
def learn_referral_success(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Train on referrals made before ``held_out_from`` and predict success for those made on or after it.

    Fits a logistic regression on the referral source and the historical club and referrer success rates.
    Metrics and all artifacts ``SuccessModel`` needs for scoring are saved to ``<output_dir>/referral_success``.
    """
    model_dir = resolve_output_path(spark, output_dir, "referral_success")
    referrals_df = store(load_referrals(spark, input_dir))
    is_train = F.col("referral_at") < midnight(held_out_from)
    scored_df = SuccessModel.fit(referrals_df.filter(is_train), model_dir).score(
        referrals_df.filter(~is_train)
    )
    predictions_df = store(
        scored_df.select("referral_id", "is_successful", "success_probability")
    )
    report_model_metrics(
        predictions_df, "is_successful", "success_probability", f"{model_dir}/quality"
    )
    return predictions_df
