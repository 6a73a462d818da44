"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.support import AT_SCALE, physical_plan, session_with
from vouchguard.operators.profiling import profile_tables
from vouchguard.plans.cleaning import collapse_reward_log
from vouchguard.plans.enrichment import prepare_lookups
from vouchguard.plans.ledger import reward_log_bursts
from vouchguard.plans.report import build_report_rows
from vouchguard.plans.verdicts import referral_verdicts
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.csv_lines import (
    extract_file_headers,
    parse_lines,
    read_export_lines,
)
from vouchguard.sources.loading import load_tables
from vouchguard.workspace import store

# The JVM never JIT-compiles methods above this bytecode size, however often they run.
MAX_JIT_METHOD_BYTES = 8000


def audit(spark, folder):
    tables = load_tables(spark, folder, SOURCES)
    return build_report_rows(tables["user_referrals"], prepare_lookups(tables))


def profile(spark, folder):
    return profile_tables(load_tables(spark, folder, SOURCES))


def parse(spark, folder):
    return parse_lines(read_export_lines(spark, folder), SOURCES)


@pytest.mark.parametrize("build", [audit, profile, parse])
def test_core_plans_are_jit_compilable_and_parallel(spark, sample_dir, capsys, build):
    df = build(
        session_with(spark, AT_SCALE | {"spark.sql.adaptive.enabled": "false"}),
        sample_dir,
    )
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas",
        physical_plan(df),
    )
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )


def test_verdicts_prune_columns_unused_by_rules(either_spark, sample_dir, capsys):
    referral_verdicts(either_spark, sample_dir).explain("formatted")
    schemas = " ".join(re.findall("ReadSchema: .*", capsys.readouterr().out))
    assert "membership_expired_date" in schemas
    assert not re.search(
        "name|phone|homeclub|location|timezone|source_transaction_id", schemas
    )


def test_line_parsing_uses_broadcast_join_without_shuffle(spark, sample_dir):
    plan = physical_plan(
        parse(
            session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}),
            sample_dir,
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_reward_log_bursts_shuffles_unskewed_groups_once(spark, sample_dir):
    assert physical_plan(reward_log_bursts(spark, sample_dir)).count("Exchange") == 1


def test_sampling_and_header_extraction_avoid_sorting(spark, sample_dir):
    plans = [physical_plan(profile(spark, sample_dir))]
    extract_file_headers(
        read_export_lines(spark, sample_dir),
        keep=lambda df: plans.append(physical_plan(df)) or store(df),
    )
    assert len(plans) == 3
    assert not re.search(r"Sort \[|SortAggregate|Window", "".join(plans))


def test_collapse_reward_log_sorts_only_grants(spark_at_scale, sample_dir):
    branches = physical_plan(collapse_reward_log(spark_at_scale, sample_dir)).split(
        "FileScan"
    )[:-1]
    sort_and_filter_flags = [
        ("SortAggregate" in branch, "- Filter " in branch) for branch in branches
    ]
    assert sorted(sort_and_filter_flags) == [(False, False), (True, True)]
    assert "".join(branches).count("Exchange") == 2
