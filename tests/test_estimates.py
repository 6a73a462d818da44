"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import rows_of, run_sql
from vouchguard.plans.enrichment_sql import ENRICHED_CTES
from vouchguard.plans.estimates import (
    DELAY_PERCENTILES,
    approx_payment_delay_quantiles,
    approx_profile,
    approx_referee_reach,
)
from vouchguard.plans.profiles_sql import PROFILE_SOURCE_TABLES
from vouchguard.plans.summaries import review_sample
from vouchguard.plans.verdicts_sql import VERDICT_CTES


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def folder(request, data_dir):
    return (
        request.getfixturevalue(request.param)
        if request.param.endswith("_dir")
        else str(data_dir / request.param)
    )


def exact_rows(query, folder):
    return sorted(
        tuple(record.values()) for record in run_sql(query, folder).to_pylist()
    )


def near(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    columns = "table_name, column_name, row_count, null_count, distinct_value_count"
    exact_counts = exact_rows(
        f"SELECT {columns} FROM ({PROFILE_SOURCE_TABLES})", folder
    )
    assert rows_of(approx_profile(spark, folder)) == [
        (*row[:4], near(row[4])) for row in exact_counts
    ]


def test_approx_reach_from_stored_sketches_is_within_tolerance(spark, folder, tmp_path):
    query = f"""{ENRICHED_CTES},
    seen AS (SELECT referrer_homeclub AS club, date_trunc('month', referral_at)::DATE AS m, referee_phone AS phone
             FROM enriched WHERE phone IS NOT NULL AND m IS NOT NULL)
    SELECT club, now.m, count(*) FILTER (seen.m = now.m), count(DISTINCT phone) FILTER (seen.m = now.m),
           count(DISTINCT phone) FILTER (seen.m >= now.m - INTERVAL 2 MONTH), count(DISTINCT phone)
    FROM (SELECT DISTINCT club, m FROM seen) now JOIN seen USING (club) WHERE seen.m <= now.m GROUP BY ALL"""
    expected = [(*row[:3], *map(near, row[3:])) for row in exact_rows(query, folder)]
    assert rows_of(approx_referee_reach(spark, folder, str(tmp_path))) == expected
    assert spark.read.parquet(f"{tmp_path}/reach_sketches").filter(
        "length(phones) < 17000"
    ).count() == len(expected)


def test_approx_quantiles_are_observed_delays_within_rank_error(spark, folder):
    query = f"""{ENRICHED_CTES}
    SELECT referral_source_category, list_sort(list(epoch_us(transaction_at) - epoch_us(referral_at)))
    FROM enriched WHERE transaction_at IS NOT NULL AND referral_at IS NOT NULL GROUP BY ALL"""
    delays = dict(exact_rows(query, folder))
    actual = rows_of(approx_payment_delay_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (source, pct, len(delays[source]))
        for source in delays
        for pct in DELAY_PERCENTILES
    ]
    for source, pct, count, seconds in actual:
        micros = round(seconds * 1e6)
        min_rank = bisect_left(delays[source], micros) + 1
        max_rank = bisect_right(delays[source], micros)
        assert min_rank <= max_rank
        assert (
            min_rank - (0.005 * count + 1)
            <= count * pct / 100
            <= max_rank + (0.005 * count + 1)
        )


def test_review_sample_is_proportionally_stratified_by_fraud_reason(spark, folder):
    query = f"{VERDICT_CTES} SELECT referral_id, fraud_reason FROM judged WHERE fraud_reason != ''"
    reason_by_id = dict(exact_rows(query, folder))
    sample = rows_of(review_sample(spark, folder))
    assert len({row[0] for row in sample}) == len(sample)
    assert all(
        reason_by_id[referral_id] == reason for referral_id, reason, _, _ in sample
    )
    quotas = {
        (reason, size): math.ceil(size / 20)
        for reason, size in Counter(reason_by_id.values()).items()
    }
    assert Counter(row[1:3] for row in sample) == quotas
    assert sum(row[3] for row in sample) == pytest.approx(len(reason_by_id))
