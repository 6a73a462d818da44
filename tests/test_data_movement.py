"""Tests for what jobs shuffle and materialize when lookups are too large to broadcast. All data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    instant,
    largest_partition_share,
    rows_of,
    get_reference_sql,
    write_tables,
)
from vouchguard.learning import evidence
from vouchguard.operators.joins import Lookup, enrich, enrich_wide
from vouchguard.operators.numbering import NumberedTable
from vouchguard.operators.sieve import sieve
from vouchguard.plans import identities, lookup_updates
from vouchguard.plans.enrichment import enrich_referrals, prepare_lookups
from vouchguard.plans.report import build_report_rows
from vouchguard.sources.catalog import LOOKUP_UPDATES, SOURCES
from vouchguard.sources.loading import load_tables
from vouchguard.sources.tables import KeyedTable
from vouchguard.workspace import store_compact


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's physical plan."""

    def get_shuffled_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffled_columns


def spy_on_stores(monkeypatch, module):
    """Patch a module's ``store_compact`` and return a list that captures each DataFrame passed to it."""
    stored_dfs = []
    monkeypatch.setattr(
        module, "store_compact", lambda df: stored_dfs.append(df) or store_compact(df)
    )
    return stored_dfs


def test_audit_shuffles_full_referral_rows_once(spark_at_scale, awkward_dir, shuffles):
    tables = load_tables(spark_at_scale, awkward_dir, SOURCES)
    shuffled_columns = shuffles(
        build_report_rows(tables["user_referrals"], prepare_lookups(tables))
    )
    assert sum("referee_name" in columns for columns in shuffled_columns) == 1


def test_enrich_wide_handles_hot_null_and_duplicate_keys_without_skew(spark_at_scale):
    facts_df = spark_at_scale.range(3000).selectExpr(
        "nullif(id DIV 2, 7) AS id",
        "CASE WHEN id % 5 < 2 THEN 0 WHEN id % 5 = 2 THEN id END AS a",
        "id % 90 AS b",
    )
    dim_df = spark_at_scale.range(0, 3000, 2).selectExpr("nullif(id, 4)", "-id")
    lookups = [
        Lookup(dim_df.toDF(on, f"value{n}"), on, {f"value{n}": 1})
        for n, on in enumerate(["a", "id", "b", "a"])
    ]
    enriched_df = enrich_wide(facts_df, lookups, "id")
    expected_df = enrich(facts_df, lookups, "id")
    assert sorted(enriched_df.columns) == sorted(expected_df.columns)
    assert rows_of(enriched_df.select(expected_df.columns)) == rows_of(expected_df)
    assert largest_partition_share(enriched_df) < 0.3


def test_numbered_table_is_compressed_and_reads_without_shuffle(
    spark, tmp_path, shuffles
):
    table = NumberedTable(spark, str(tmp_path), "id")
    for batch_id, (end, step) in enumerate([(200, 1), (260, 3), (0, 1), (300, 7)]):
        table.commit(
            batch_id, spark.range(0, end, step).selectExpr("id", f"{batch_id} AS batch")
        )
    df = table.read()
    assert shuffles(df) == []
    assert rows_of(df) == rows_of(KeyedTable(spark, str(tmp_path), ["id"]).read())
    part_file = next(Path(tmp_path).glob("batch-*0/*.parquet"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(("words", "most_others"), [(2**18, 5), (1, 5000)])
def test_sieve_has_no_false_negatives_even_when_saturated(
    spark_at_scale, monkeypatch, words, most_others
):
    monkeypatch.setattr("vouchguard.operators.sieve._WORDS", words)
    df = spark_at_scale.range(5000).selectExpr(
        "id", "if(id % 2 = 0, NULL, string(id)) AS text"
    )
    filter_keys = {
        "id": df.filter("id % 10 = 0").select("id"),
        "text": df.filter("id % 7 = 0").select("text"),
    }
    actual_ids = {row_id for row_id, _ in rows_of(sieve(df, filter_keys))}
    expected_ids = {
        row_id for row_id in range(5000) if row_id % 10 == 0 or row_id % 14 == 7
    }
    assert expected_ids <= actual_ids
    assert len(actual_ids - expected_ids) <= most_others


def test_refresh_cleans_only_lookup_rows_for_affected_referrals(
    spark_at_scale, tmp_path, monkeypatch
):
    keys = [f"key {n}" for n in range(300)]
    tables = dict.fromkeys([*SOURCES, *LOOKUP_UPDATES.values()], []) | {
        "user_referrals": [
            dict.fromkeys(["referral_id", "referrer_id", "transaction_id"], key)
            for key in keys
        ],
        "user_logs": [
            {"id": n, "user_id": key, "homeclub": key} for n, key in enumerate(keys)
        ],
        "paid_transactions": [
            {"transaction_id": key, "transaction_type": key} for key in keys
        ],
        "payment_updates": [
            {"update_id": 1, "transaction_id": "key 7", "transaction_type": "changed"}
        ],
    }
    calls = []
    input_dir = write_tables(tmp_path, tables)
    job = lookup_updates.audit_refresh_from_lookups
    monkeypatch.setattr(
        lookup_updates,
        "prepare_lookups",
        lambda dfs: calls.append(dfs) or prepare_lookups(dfs),
    )
    assert_matches_sql(
        job(spark_at_scale, input_dir, refreshes=1), get_reference_sql(job), input_dir
    )
    assert [calls[-1][name].count() for name in ("user_logs", "paid_transactions")] == [
        1,
        1,
    ]


def test_unrelated_referees_shuffle_no_match_or_blocking_keys(
    spark_at_scale, tmp_path, monkeypatch, shuffles
):
    referrals = [
        {
            "referral_id": f"{n}",
            "referee_name": f"Guest{n} Doe",
            "referee_phone": f"{n}",
        }
        for n in range(40)
    ]
    input_dir = write_tables(
        tmp_path, {"user_referrals": referrals, "user_logs": [], "lead_log": []}
    )
    stored_dfs = spy_on_stores(monkeypatch, identities)
    assert [
        row[3]
        for row in rows_of(
            identities.resolve_referee_identities(spark_at_scale, input_dir)
        )
    ] == [1] * 40
    match_keys_df, blocks_df = (
        next(df for df in stored_dfs if name in df.columns) for name in ("clue", "stem")
    )
    assert not any("clue" in columns for columns in shuffles(match_keys_df))
    assert match_keys_df.isEmpty() and blocks_df.isEmpty()


@pytest.fixture(scope="module")
def gathered(spark_at_scale, tmp_path_factory):
    """Return the evidence DataFrame for a few referrals and the count lookups joined into it, by join key."""
    columns = (
        "referral_id",
        "referrer_id",
        "referee_phone",
        "transaction_id",
        "referral_at",
    )
    referrals = [
        ("r1", "ana", "desk", "twice", instant("2025-01-01 10:05")),
        ("r2", "ana", "desk", "twice", instant("2025-01-01 10:55")),
        ("r3", "bo", "desk", "once", None),
        ("r4", "ana", "own", None, instant("2025-01-01 11:00")),
        ("r5", None, "other", "unclaimed", instant("2025-01-01 10:05")),
        ("r6", "bo", None, None, None),
    ]
    tables = dict.fromkeys([*SOURCES, "referral_reviews"], [])
    tables["user_referrals"] = [
        dict(zip(columns, row, strict=True)) for row in referrals
    ]
    input_dir = write_tables(tmp_path_factory.mktemp("evidence"), tables)
    lookups = {}

    def capture_lookups(referrals_df, prepared_lookups, extra):
        lookups.update({lookup.on: lookup.table for lookup in extra})
        return enrich_referrals(referrals_df, prepared_lookups, extra)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(evidence, "enrich_referrals", capture_lookups)
        return (
            evidence.load_evidence(spark_at_scale, input_dir, evidence.HELD_OUT_FROM),
            lookups,
        )


def test_single_use_phones_and_payments_are_counted_without_lookup_rows(gathered):
    evidence_df, lookups = gathered
    assert rows_of(lookups["referee_phone"]) == [("desk", 3, 2)]
    assert rows_of(lookups["transaction_id"]) == [("twice", 2, 1)]
    df = evidence_df.select(
        "referral_id",
        "phone_referrals",
        "phone_referrers",
        "payment_claims",
        "payment_claimants",
    )
    assert rows_of(df) == [
        ("r1", 3, 2, 2, 1),
        ("r2", 3, 2, 2, 1),
        ("r3", 3, 2, 1, 1),
        ("r4", 1, 1, 0, 0),
        ("r5", 1, 0, 1, 0),
        ("r6", 0, 0, 0, 0),
    ]


def test_hourly_lookup_contains_only_hours_with_multiple_referrals(gathered):
    evidence_df, lookups = gathered
    assert rows_of(
        lookups["referrer_hour"].select(
            "referrer_hour.referrer_id", "referrals_in_hour"
        )
    ) == [("ana", 2)]
    cols = [
        "referral_id",
        "referrals_in_hour",
        "referrer_referrals",
        "referrer_busiest_hour",
        "referrer_burst_share",
    ]
    assert rows_of(evidence_df.select(cols)) == [
        ("r1", 2, 3, 2, 1 - 2 / 3),
        ("r2", 2, 3, 2, 1 - 2 / 3),
        ("r3", 0, 2, 2, 0.5),
        ("r4", 1, 3, 2, 1 - 2 / 3),
        ("r5", 0, 0, 0, 0),
        ("r6", 0, 2, 2, 0.5),
    ]
