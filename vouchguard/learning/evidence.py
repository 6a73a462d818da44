"""Build per-referral features from the source tables and join fraud labels from staff reviews."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import (
    HOUR,
    to_local_ntz,
    midnight,
    seconds_between,
    time_bucket_start,
)
from vouchguard.operators.joins import Lookup
from vouchguard.operators.sieve import sieve
from vouchguard.operators.skew import reusable
from vouchguard.plans.enrichment import RULE_SOURCES, enrich_referrals, prepare_lookups
from vouchguard.plans.verdicts import is_successful, with_verdicts
from vouchguard.sources.loading import load_tables
from vouchguard.workspace import store

# Train/test cutoff: models train on reviews before this date and are evaluated on the rest.
HELD_OUT_FROM = date(2025, 11, 1)

EVIDENCE = (
    "referrer_referrals",
    "referrer_busiest_hour",
    "referrer_burst_share",
    "referrals_in_hour",
    "phone_referrals",
    "phone_referrers",
    "payment_claims",
    "payment_claimants",
    "payment_delay_seconds",
    "local_hour",
    "num_reward_days",
    "is_own_phone",
    "is_member",
    "is_successful",
    "is_reward_granted",
    "is_business_logic_valid",
)

# Keys that referrals may share, mapped to the names of their referral count and distinct referrer count features.
_SHARED_VALUES = {
    "referee_phone": ("phone_referrals", "phone_referrers"),
    "transaction_id": ("payment_claims", "payment_claimants"),
}


def _shared_value_lookup(
    referrals: DataFrame, key: str, referrals_col: str, referrers_col: str
) -> Lookup:
    """Build a lookup of referral and distinct referrer counts for each duplicated value of ``key``."""
    hashed_df = referrals.filter(F.isnotnull(key)).select(
        key, "referrer_id", F.xxhash64(key).alias("digest")
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = sieve(hashed_df, {"digest": duplicate_hashes_df})
    counts_df = candidates_df.groupBy(key).agg(
        F.count("*").alias(referrals_col),
        F.count_distinct("referrer_id").alias(referrers_col),
    )
    return Lookup(reusable(counts_df.filter(F.col(referrals_col) > 1)), key)


def _count_or_default(count: str, *required_cols: str) -> Column:
    """Return the ``count`` column, filling nulls with 1 if all ``required_cols`` are non-null and 0 otherwise."""
    return F.coalesce(
        count,
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols)).cast(
            "bigint"
        ),
    )


def _fill_singleton_counts(enriched_df: DataFrame) -> DataFrame:
    """Fill in counts for keys that the lookups omit because they occur only once."""
    counts = {
        "referrals_in_hour": _count_or_default(
            "referrals_in_hour", "referrer_id", "referral_at"
        )
    }
    for key, (referrals_col, referrers_col) in _SHARED_VALUES.items():
        counts |= {
            referrals_col: _count_or_default(referrals_col, key),
            referrers_col: _count_or_default(referrers_col, key, "referrer_id"),
        }
    return enriched_df.withColumns(counts)


def _referrer_hour() -> Column:
    """Return a composite join key of referrer and hour, or null if either is missing."""
    key = F.struct("referrer_id", time_bucket_start("referral_at", HOUR).alias("start"))
    return F.when(F.isnotnull("referrer_id") & F.isnotnull("referral_at"), key)


def _activity_lookups(referrals: DataFrame) -> list[Lookup]:
    """Build lookups of referral activity per referrer, ``referrer_hour``, phone number and transaction."""
    hour = time_bucket_start("referral_at", HOUR).alias("referral_at")
    with_referrer_df = referrals.filter("referrer_id IS NOT NULL")
    hourly_df = reusable(
        with_referrer_df.groupBy("referrer_id", hour).agg(
            F.count("*").alias("referrals_in_hour")
        )
    )
    bursts_df = hourly_df.filter("referrals_in_hour > 1").select(
        _referrer_hour().alias("referrer_hour"), "referrals_in_hour"
    )
    referrer_stats_df = hourly_df.groupBy("referrer_id").agg(
        F.sum("referrals_in_hour").alias("referrer_referrals"),
        F.max("referrals_in_hour").alias("referrer_busiest_hour"),
        (1 - F.count("*") / F.sum("referrals_in_hour")).alias("referrer_burst_share"),
    )
    return [
        Lookup(reusable(bursts_df.dropna()), "referrer_hour"),
        Lookup(
            referrer_stats_df,
            "referrer_id",
            dict.fromkeys(referrer_stats_df.columns[1:], 0),
        ),
        *(
            _shared_value_lookup(referrals, key, *count_cols)
            for key, count_cols in _SHARED_VALUES.items()
        ),
    ]


def _review_label_lookup(reviews_df: DataFrame, held_out_from: date) -> Lookup:
    split = F.when(F.col("reviewed_at") < midnight(held_out_from), "train").otherwise(
        "test"
    )
    labels_df = reviews_df.dropna().select(
        "referral_id", "is_fraud", split.alias("split")
    )
    return Lookup(labels_df, "referral_id", {"split": "unlabelled"})


def load_evidence(
    spark: SparkSession, input_dir: str, held_out_from: date
) -> DataFrame:
    """Return one row per referral with the ``EVIDENCE`` features, the ``is_fraud`` label and the ``split``.

    The split is 'train' for reviews before ``held_out_from``, 'test' for reviews on or after it, and
    'unlabelled' for referrals without a dated label. No feature is derived from the labels.
    """
    tables = load_tables(
        spark, input_dir, ["user_referrals", *RULE_SOURCES, "referral_reviews"]
    )
    referrals = tables["user_referrals"].withColumn("referrer_hour", _referrer_hour())
    extra_lookups = [
        *_activity_lookups(referrals),
        _review_label_lookup(tables["referral_reviews"], held_out_from),
    ]
    verdicts_df = with_verdicts(
        enrich_referrals(referrals, prepare_lookups(tables), extra_lookups)
    )
    features_df = _fill_singleton_counts(verdicts_df).withColumns(
        {
            "payment_delay_seconds": seconds_between("referral_at", "transaction_at"),
            "local_hour": F.hour(to_local_ntz("referral_at", F.col("referrer_zone"))),
            "is_own_phone": F.expr("(referee_phone = referrer_phone_number) IS TRUE"),
            "is_member": F.isnotnull("referrer_record_id"),
            "is_successful": is_successful(),
        }
    )
    return store(features_df.select("referral_id", *EVIDENCE, "is_fraud", "split"))
