"""Test models for holdout performance, data leakage and handling of small or empty training sets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.made_up import edge_case_tables
from tests.support import instant, rows_of, run_sql, write_tables
from vouchguard.learning.behaviour import (
    FEATURES,
    learn_referrer_segments,
    referrer_anomaly_scores,
    segment,
    squared_mahalanobis,
)
from vouchguard.learning.forecast import forecast_daily_counts, forecast_referral_volume
from vouchguard.learning.fraud import learn_fraud_score
from vouchguard.learning.rule_mining import mine_rules, suggest_audit_rules
from vouchguard.learning.success import (
    SuccessModel,
    learn_referral_success,
    load_referrals,
)
from vouchguard.plans.verdicts_sql import VERDICT_CTES

TABLES = edge_case_tables()
CUTOFF = instant("2025-11-01")


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_scores(actual_df, expected_df):
    assert rows_of(actual_df) == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-9)) for row in rows_of(expected_df)
    ]


def write_modified_tables(tmp_path, table, time_column, start, get_overrides):
    """Write the edge-case tables, applying overrides to the rows of `table` dated at or after `start`."""
    rows = [
        (
            row | get_overrides(row)
            if row[time_column] and row[time_column] >= start
            else row
        )
        for row in TABLES[table]
    ]
    assert rows != TABLES[table]
    return write_tables(tmp_path, TABLES | {table: rows})


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_fraud_scores_meet_minimum_holdout_auc(
    spark, data_dir, tmp_path, scale, least_area
):
    scores = to_pandas(learn_fraud_score(spark, str(data_dir / scale), str(tmp_path)))
    referrals = pd.read_parquet(data_dir / scale / "user_referrals.parquet")
    assert sorted(scores.referral_id) == sorted(referrals.referral_id)
    assert scores.fraud_score.between(0, 1).all()
    labelled = scores.merge(
        pd.read_parquet(data_dir / scale / "referral_reviews.parquet").dropna()
    )
    assert len(labelled) == (scores.split != "unlabelled").sum()
    assert ((labelled.split == "test") == (labelled.reviewed_at >= CUTOFF)).all()
    holdout = labelled[labelled.split == "test"]
    auc = area_under_roc(holdout.is_fraud.astype(bool), holdout.fraud_score)
    assert auc >= least_area
    assert spark.read.parquet(
        f"{tmp_path}/fraud_score/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-9)


def test_holdout_labels_do_not_leak_into_fraud_scores(
    spark_at_scale, awkward_dir, tmp_path
):
    def flip_label(row):
        return {"is_fraud": None if row["is_fraud"] is None else not row["is_fraud"]}

    flipped_dir = write_modified_tables(
        tmp_path, "referral_reviews", "reviewed_at", CUTOFF, flip_label
    )
    assert_same_scores(
        learn_fraud_score(spark_at_scale, flipped_dir),
        learn_fraud_score(spark_at_scale, awkward_dir),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_success_predictions_meet_holdout_auc_and_calibration_targets(
    spark, data_dir, tmp_path, scale
):
    scores = to_pandas(
        learn_referral_success(spark, str(data_dir / scale), str(tmp_path))
    )
    assert (
        len(scores)
        == (
            pd.read_parquet(data_dir / scale / "user_referrals.parquet").referral_at
            >= CUTOFF
        ).sum()
    )
    assert scores.success_probability.between(0, 1).all()
    assert area_under_roc(scores.is_successful, scores.success_probability) >= 0.6
    assert scores.success_probability.mean() == pytest.approx(
        scores.is_successful.mean(), abs=0.08
    )
    assert (tmp_path / "referral_success/model").is_dir()


def test_saved_model_scores_new_referrals_without_training_data(
    spark, awkward_dir, tmp_path
):
    expected_df = learn_referral_success(spark, awkward_dir, str(tmp_path))
    new_rows = [
        row
        for row in TABLES["user_referrals"]
        if row["referral_at"] and row["referral_at"] >= CUTOFF
    ]
    referrals_df = load_referrals(
        spark, write_tables(tmp_path / "input", TABLES | {"user_referrals": new_rows})
    )
    scored_df = SuccessModel(spark, f"{tmp_path}/referral_success").score(referrals_df)
    assert_same_scores(scored_df.select(expected_df.columns), expected_df)


def test_holdout_outcomes_do_not_leak_into_success_predictions(
    spark, awkward_dir, tmp_path
):
    outcome = {
        "user_referral_status_id": 2,
        "referral_reward_id": None,
        "transaction_id": None,
        "updated_at": None,
    }
    masked_dir = write_modified_tables(
        tmp_path, "user_referrals", "referral_at", CUTOFF, lambda _: outcome
    )
    actual_df, expected_df = (
        learn_referral_success(spark, input_dir)
        for input_dir in (masked_dir, awkward_dir)
    )
    assert_same_scores(
        actual_df.drop("is_successful"), expected_df.drop("is_successful")
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def behaviour(folder):
    query = f"""{VERDICT_CTES}
    SELECT referrer_id, ln(count(*)) AS log_referrals, avg((referral_status = 'Berhasil')::INT) AS success_share,
           avg((num_reward_days > 0)::INT) AS reward_share, avg((NOT is_business_logic_valid)::INT) AS invalid_share
    FROM judged WHERE referrer_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    return run_sql(query, folder).to_pandas().set_index("referrer_id")


def test_segments_are_compact_and_centroids_are_saved(
    spark, folder, behaviour, tmp_path
):
    segments = (
        to_pandas(learn_referrer_segments(spark, folder, str(tmp_path)))
        .set_index("referrer_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(segments[list(FEATURES)], behaviour)
    scaled = (behaviour - behaviour.mean()) / behaviour.std(ddof=0)
    centroids = scaled.groupby(segments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(segments)), segments.segment].sum()
        <= 0.5 * (scaled.to_numpy() ** 2).sum()
    )
    saved_model = pd.read_parquet(tmp_path / "referrer_segments")
    assert np.stack(saved_model.scaled_centres).T == pytest.approx(
        centroids.to_numpy(), abs=0.01
    )


def test_five_distinct_rows_use_five_segments_despite_constant_feature(spark, tmp_path):
    feature_expr = "array(0D, 0.001D, 1D, 50D, 51D)[int(least(id, 4))] AS varied"
    df = spark.range(500).selectExpr(feature_expr, "0.3D AS constant")
    segments = rows_of(segment(df, ["varied", "constant"], 5, str(tmp_path)).distinct())
    assert sorted(row[-1] for row in segments) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("different", [1, 3])
def test_one_segment_per_distinct_row_when_fewer_than_k(spark, tmp_path, different):
    df = spark.range(30).selectExpr(
        f"double(id % {different}) AS varied", "0.3D AS constant"
    )
    segments = rows_of(segment(df, ["varied", "constant"], 5, str(tmp_path)).distinct())
    assert sorted(row[-1] for row in segments) == list(range(different))


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, folder, behaviour):
    centred = (behaviour - behaviour.mean()).to_numpy()
    expected = (centred @ np.linalg.pinv(behaviour.cov(ddof=0)) * centred).sum(axis=1)
    assert [
        score for _, _, score in rows_of(referrer_anomaly_scores(spark, folder))
    ] == pytest.approx(expected)


def test_mean_anomaly_score_equals_covariance_rank(spark):
    columns = [
        "id % 7 / 7 AS a",
        "id % 3 / 3 AS b",
        "1 - id % 7 / 7 AS mirror",
        "1 / 3 AS flat",
    ]
    df = spark.range(300).selectExpr(*columns)
    for features, rank in ((["a", "b", "mirror", "flat"], 2), (["flat"], 0)):
        assert np.mean(
            rows_of(df.select(squared_mahalanobis(df, features)))
        ) == pytest.approx(rank)


def test_forecast_outperforms_constant_baseline(spark, data_dir):
    forecasts = to_pandas(forecast_referral_volume(spark, str(data_dir / "sf0.1")))
    referral_dates = (
        pd.read_parquet(data_dir / "sf0.1/user_referrals.parquet")
        .referral_at.dropna()
        .dt.date
    )
    by_day, by_club = (
        forecasts.groupby(name)[["actual", "forecast"]].sum()
        for name in ("referral_day", "club")
    )
    assert len(forecasts) == 28 * len(by_club)
    assert (
        by_day.actual.to_dict()
        == referral_dates[referral_dates >= date(2026, 2, 1)].value_counts().to_dict()
    )
    baseline = referral_dates.between(date(2026, 1, 4), date(2026, 1, 31)).sum() / 28
    assert (by_day.forecast - by_day.actual).abs().sum() <= 0.8 * (
        baseline - by_day.actual
    ).abs().sum()
    assert (by_club.forecast - by_club.actual).abs().sum() <= 0.3 * by_club.actual.sum()


def test_holdout_referrals_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    start = instant("2026-02-01")
    masked_dir = write_modified_tables(
        tmp_path,
        "user_referrals",
        "referral_at",
        start,
        lambda _: {"referral_at": None},
    )
    assert_same_scores(
        *(
            forecast_referral_volume(spark, input_dir).drop("actual")
            for input_dir in (masked_dir, awkward_dir)
        )
    )


@pytest.mark.parametrize("days", [7, 30, 77, 84, 500])
def test_forecast_extrapolates_constant_history_of_any_length(spark, days):
    columns = [
        "'a' AS club",
        "DATE '2026-02-01' - int(id) AS referral_day",
        "9 AS actual",
    ]
    history_df = spark.range(1, days + 1).selectExpr(*columns)
    forecasts = [
        row[-1]
        for row in rows_of(forecast_daily_counts(history_df, date(2026, 2, 1), 28))
    ]
    assert np.mean(forecasts) == pytest.approx(9, rel=0.08)


def test_declining_forecast_is_clipped_at_zero(spark):
    columns = [
        "'a' AS club",
        "DATE '2026-02-01' - int(id) AS referral_day",
        "id AS actual",
    ]
    history_df = spark.range(1, 141).selectExpr(*columns)
    forecasts = [
        row[-1]
        for row in rows_of(forecast_daily_counts(history_df, date(2026, 2, 1), 28))
    ]
    assert forecasts == [0.0] * 28


def test_mine_rules_recovers_true_rules_and_ignores_noise(spark):
    signals = tuple(f"pmod(hash(id, {seed}), 3) = 0" for seed in range(6))
    true_rules = [
        f"{signals[0]} AND {signals[1]}",
        f"{signals[2]} AND {signals[3]} AND {signals[4]}",
    ]
    label_expr = f"({true_rules[0]}) OR ({true_rules[1]}) OR id % 29 = 0 AS is_fraud"
    labelled_df = spark.range(6000).selectExpr(
        "id", label_expr, "if(id < 4000, 'train', 'test') AS split"
    )
    rules_df = mine_rules(labelled_df, signals, min_precision=0.6).select(
        "rule_no", "rule", "test_precision"
    )
    assert rows_of(rules_df) == [(1, true_rules[0], 1.0), (2, true_rules[1], 1.0)]


def test_suggested_rules_meet_minimum_holdout_precision_and_recall(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rules = to_pandas(suggest_audit_rules(spark, input_dir))
    query = f"""{VERDICT_CTES} SELECT count(*) FROM judged JOIN loaded_referral_reviews USING (referral_id)
    WHERE is_business_logic_valid AND is_fraud AND reviewed_at >= '2025-11-01'"""
    assert rules.test_frauds.sum() >= 0.5 * rules.test_reviews.sum()
    assert rules.test_frauds.sum() >= 0.5 * run_sql(query, input_dir)[0][0].as_py()


@pytest.mark.parametrize(
    "job",
    [
        learn_fraud_score,
        learn_referral_success,
        learn_referrer_segments,
        referrer_anomaly_scores,
        forecast_referral_volume,
        suggest_audit_rules,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
