"""Test row numbering, scans, temporal operators and statistics against brute-force references."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    AT_SCALE,
    in_order,
    instant,
    largest_partition_share,
    rows_of,
    session_with,
)
from vouchguard.functions.times import MINUTE
from vouchguard.operators.numbering import number_rows
from vouchguard.operators.scans import (
    first_row,
    group_sum,
    last_non_null,
    next_row,
    previous_row,
    running_max,
    running_sum,
    scan,
)
from vouchguard.operators.statistics import (
    exact_percentiles,
    find_heavy_hitters,
    stratified_sample,
)
from vouchguard.operators.temporal import (
    as_of_join,
    sessionize,
    count_following_events,
    with_trailing_counts,
)


def minutes(count):
    return timedelta(minutes=count)


def events(seed, size=300):
    """Return (id, key, timestamp) rows spanning the Unix epoch, with many ties. About half share one hot key."""
    rng = random.Random(seed)
    start = instant("1969-12-31T20:00")
    return [
        (
            row_id,
            rng.choice(["hot", f"k{rng.randrange(25)}"]),
            start + minutes(5 * rng.randrange(99)),
        )
        for row_id in range(size)
    ]


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_row_numbers_follow_code_point_order_for_any_partition_count(spark, partitions):
    session = session_with(
        spark, AT_SCALE | {"spark.sql.shuffle.partitions": str(partitions)}
    )
    ids = [f"id{number}" for number in range(30)] + ["", " ", "Z", "é", "￮", "🏋"]
    numbered = number_rows(
        session.createDataFrame([(text,) for text in ids], "id string"),
        ["id"],
        "no",
        start=10,
    )
    assert numbered.total == len(ids)
    assert [tuple(row) for row in numbered.rows.collect()] == list(
        enumerate(sorted(ids), start=10)
    )


def test_row_numbering_is_distributed_across_partitions(spark_at_scale):
    assert (
        largest_partition_share(
            number_rows(spark_at_scale.range(20_000), ["id"], "no").rows
        )
        < 0.35
    )


def test_scans_match_reference(either_spark):
    rng = random.Random(3)
    keys = ["hot", None, "hot", *"abcdef"]
    rows = [
        (
            n,
            rng.choice(keys[: rng.choice([3, 9])]),
            n if n % 97 == 0 or n < 20 else None,
        )
        for n in range(400)
    ]
    scanned_df = scan(
        either_spark.createDataFrame(rows, "id int, key string, amount int"),
        ["key"],
        [F.desc("id")],
        so_far=running_sum(F.col("amount")),
        whole=group_sum(F.col("id")),
        known=last_non_null(F.col("amount")),
        first=first_row("id"),
        before=previous_row("id"),
        after=next_row("id"),
    )
    expected = []
    for key in set(keys):
        group = [row for row in reversed(rows) if row[1] == key]
        ids = [None, *(row[0] for row in group), None]
        for pos, row in enumerate(group, start=1):
            amounts = [amount for _, _, amount in group[:pos] if amount is not None]
            last_amount = amounts[-1] if amounts else None
            expected.append(
                (
                    row[0],
                    sum(amounts),
                    sum(ids[1:-1]),
                    last_amount,
                    ids[1],
                    ids[pos - 1],
                    ids[pos + 1],
                )
            )
    actual_df = scanned_df.selectExpr(
        "id",
        "so_far",
        "whole",
        "known",
        "first.id AS a",
        "before.id AS b",
        "after.id AS c",
    )
    assert rows_of(actual_df) == in_order(expected)


def test_scan_distributes_hot_key_across_partitions(spark):
    session = session_with(spark, AT_SCALE | {"spark.sql.shuffle.partitions": "20"})
    df = session.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    assert (
        largest_partition_share(
            scan(df, ["key"], ["id"], total=running_sum(F.col("id")))
        )
        < 0.3
    )


def test_running_max_ignores_nulls(either_spark):
    rng = random.Random(11)
    values = [
        None,
        *(rng.choice([None, number + rng.randrange(90)]) for number in range(300)),
    ]
    df = either_spark.createDataFrame(
        [("hot", *row) for row in enumerate(values)], "key string, id int, value int"
    )
    actual_df = scan(df, ["key"], ["id"], peak=running_max(F.col("value"))).select(
        "id", "peak"
    )
    expected = [
        max((v for v in values[: n + 1] if v is not None), default=None)
        for n in range(len(values))
    ]
    assert rows_of(actual_df) == list(enumerate(expected))


def test_as_of_join_selects_latest_version_at_or_before_timestamp(either_spark):
    probes = events(4)
    versions = {(key, ts): row_id for row_id, key, ts in events(5, size=80)}
    joined_df = as_of_join(
        either_spark.createDataFrame(probes, "id int, key string, at timestamp"),
        either_spark.createDataFrame(
            [(*key_ts, n) for key_ts, n in versions.items()],
            "key string, since timestamp, n int",
        ),
        ["key"],
        "at",
        "since",
    )
    expected = []
    for row_id, key, ts in probes:
        candidates = [(t, n) for (k, t), n in versions.items() if k == key and t <= ts]
        expected.append((row_id, key, ts, *max(candidates, default=(None, None))))
    assert rows_of(joined_df) == expected


def test_count_following_events_includes_both_window_bounds(either_spark):
    probes = events(6)
    event_rows = events(7, size=120)
    actual_df = count_following_events(
        either_spark.createDataFrame(probes, "id int, key string, at timestamp"),
        either_spark.createDataFrame(
            event_rows, "event_id int, key string, event_at timestamp"
        ),
        ["key"],
        "at",
        "event_at",
        15 * MINUTE,
    )
    expected = []
    for row_id, key, ts in probes:
        if following := [
            (t, n) for n, k, t in event_rows if k == key and ts <= t <= ts + minutes(15)
        ]:
            expected.append((row_id, key, ts, *min(following), len(following)))
    assert rows_of(actual_df) == expected


def test_trailing_counts_include_ties_and_exclude_lower_bound(either_spark):
    rows = events(8) + [
        (row_id, "hot", instant("1970-01-01")) for row_id in range(300, 500)
    ]
    df = either_spark.createDataFrame(rows, "id int, key string, at timestamp")
    counts_df = with_trailing_counts(
        df, ["key"], "at", {"short": 5 * MINUTE, "long": 60 * MINUTE}, row_id="id"
    )

    def count_in_window(key, ts, window_minutes):
        return sum(
            k == key and ts - minutes(window_minutes) < t <= ts for _, k, t in rows
        )

    assert rows_of(counts_df) == [
        (row_id, key, ts, count_in_window(key, ts, 5), count_in_window(key, ts, 60))
        for row_id, key, ts in rows
    ]


def test_sessionize_starts_new_session_when_gap_equals_timeout(spark):
    rows = events(9)
    df = spark.createDataFrame(rows, "id int, key string, at timestamp")
    expected = []
    for key in {key for _, key, _ in rows}:
        sessions = []
        for ts in sorted(t for _, k, t in rows if k == key):
            if not sessions or ts - sessions[-1][-1] >= minutes(10):
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, n, session[0], session[-1], len(session))
            for n, session in enumerate(sessions, start=1)
        ]
    assert rows_of(
        sessionize(df, ["key"], "at", 10 * MINUTE, {"events": F.lit(True)})
    ) == sorted(expected)


def test_percentiles_interpolate_like_numpy(either_spark):
    rng = random.Random(10)
    groups = {
        "hot": [rng.randrange(-40, 40) / 4 for _ in range(500)],
        "pair": [1.0, 3.0],
        "single": [7.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"lowest": 0.0, "median": 0.5, "high": 0.99, "highest": 1.0}
    actual = rows_of(
        exact_percentiles(
            either_spark.createDataFrame(rows, "k string, v double"),
            ["k"],
            "v",
            quantiles,
        )
    )
    assert [row[:2] for row in actual] == [
        (key, len(values)) for key, values in groups.items()
    ]
    for key, _, *percentiles in actual:
        assert percentiles == pytest.approx(
            np.quantile(groups[key], list(quantiles.values()))
        )


def test_stratified_sample_is_exact_deterministic_and_uniform(either_spark):
    stratum_expr = "CASE WHEN id < 1 THEN 'a' WHEN id < 22 THEN 'b' ELSE 'c' END AS s"
    df = either_spark.range(40_022).selectExpr("id", stratum_expr)
    sample = rows_of(stratified_sample(df, "s", "id", one_in=20))
    assert Counter(row[1:] for row in sample) == {
        ("a", 1, 1.0): 1,
        ("b", 21, 10.5): 2,
        ("c", 40_000, 20.0): 2000,
    }
    assert all(
        400 < count < 600
        for count in Counter(row[0] * 4 // 40_022 for row in sample).values()
    )
    assert rows_of(stratified_sample(df.repartition(3), "s", "id", one_in=20)) == sample
    assert rows_of(stratified_sample(df, "s", "id", one_in=20, seed=1)) != sample


def test_heavy_hitters_include_value_exactly_at_threshold(spark):
    value_expr = "CASE WHEN id % 2 = 1 THEN NULL WHEN id % 200 = 0 THEN 'thin' WHEN id < 900 THEN 'rare' ELSE string(id) END"
    columns = {
        "mixed": spark.range(100_000).selectExpr(value_expr),
        "empty": spark.range(5).selectExpr("string(NULL)"),
    }
    assert rows_of(find_heavy_hitters(columns, 0.01)) == [
        ("mixed", "thin", 50_000, 500)
    ]
