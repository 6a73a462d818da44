"""Baseline forecast of daily referrals per club, used to detect spikes and missing exports."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import utc_date
from vouchguard.plans.enrichment import load_enriched
from vouchguard.registry import job
from vouchguard.workspace import store

_WEEK = 7

# Half-life of the exponential decay applied to referrals when computing weekday and club shares.
_HALF_LIFE_DAYS = 120

# The level and trend use a longer half-life because campaigns affect them more than the shares.
_TREND_HALF_LIFE_WEEKS = 52

# Ridge penalty that shrinks the slope by half with five weeks of history and by a tenth with twelve.
_SLOPE_PENALTY = 12


def _weekly_level(history_df: DataFrame, weekday_shares: Sequence[float]) -> Column:
    """Estimate chain-wide referrals for the week of ``day_no`` by weighted linear regression on weekly totals.

    The first week is weighted by the fraction the history covers. A week with no referrals across the
    chain is treated as a missing export rather than a level of 0.
    """
    week = F.floor(F.col("day_no") / _WEEK)
    if not (
        totals := sorted(
            history_df.groupBy(week).agg(F.sum("actual"), F.min("day_no")).collect()
        )
    ):
        return F.lit(0.0)
    weeks, referrals, first_days = np.array(totals).T
    coverage = np.ones(len(weeks))
    coverage[0] = sum(weekday_shares[first_days[0] % _WEEK :])
    decay = np.exp2((weeks - weeks[-1]) / _TREND_HALF_LIFE_WEEKS)
    mean_week = np.average(weeks, weights=decay * coverage)
    level = decay @ referrals / (decay @ coverage)
    slope = (
        decay
        * referrals
        @ (weeks - mean_week)
        / (decay * coverage @ (weeks - mean_week) ** 2 + _SLOPE_PENALTY)
    )
    return F.greatest(
        float(level) + float(slope) * (week - float(mean_week)), F.lit(0.0)
    )


def forecast_daily_counts(counts_df: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast ``actual`` per ``club`` and ``referral_day`` from ``start`` on, using only earlier days.

    The forecast is the product of the chain-wide weekly level, the weekday share and the club share.
    Individual clubs have too few daily referrals to estimate their own seasonality or trend.
    """
    history_df = counts_df.withColumn(
        "day_no", F.datediff("referral_day", F.lit(start))
    ).filter("day_no < 0")
    # Clamp the exponent to avoid underflow, so inactive clubs keep a nonzero share.
    weight = F.sum(
        F.col("actual")
        * F.pow(2, F.greatest(F.col("day_no") / _HALF_LIFE_DAYS, F.lit(-100)))
    )
    weekday = F.pmod("day_no", F.lit(_WEEK))
    weekday_weights = dict(history_df.groupBy(weekday).agg(weight).collect())
    total_weight = sum(weekday_weights.values()) or 1.0
    shares = [weekday_weights.get(day, 0.0) / total_weight for day in range(_WEEK)]
    forecast_df = (
        history_df.groupBy("club")
        .agg((weight / total_weight).alias("club_share"))
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("referral_day", F.date_add(F.lit(start), F.col("day_no")))
        .withColumn(
            "forecast",
            _weekly_level(history_df, shares)
            * F.get(F.lit(shares), weekday)
            * F.col("club_share"),
        )
    )
    joined_df = forecast_df.join(counts_df, ["club", "referral_day"], "left").fillna(
        0, ["actual"]
    )
    return joined_df.select("club", "referral_day", "actual", "forecast")


@job
def forecast_referral_volume(
    spark: SparkSession, input_dir: str, start: date = date(2026, 2, 1), days: int = 28
) -> DataFrame:
    """Return forecast and actual referral counts per club and UTC day from ``start`` on."""
    counts_df = (
        load_enriched(spark, input_dir, ["user_logs"])
        .groupBy(
            F.col("referrer_homeclub").alias("club"),
            utc_date("referral_at").alias("referral_day"),
        )
        .agg(F.count("*").alias("actual"))
    )
    return forecast_daily_counts(store(counts_df), start, days)
