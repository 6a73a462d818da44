"""Point-in-time replay of the audit, used to distinguish late grants from persistent violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.operators.dedupe import keep_last
from vouchguard.operators.joins import Lookup
from vouchguard.operators.scans import Scan, next_row, apply_within_groups
from vouchguard.operators.temporal import build_state_periods
from vouchguard.plans.cleaning import is_grant
from vouchguard.plans.enrichment import (
    NO_TRANSACTION,
    RULE_SOURCES,
    enrich_referrals,
    prepare_lookups,
)
from vouchguard.plans.updates import VERSIONED_TABLES, dated_versions
from vouchguard.plans.verdicts import with_verdicts
from vouchguard.registry import job
from vouchguard.sources.loading import load_tables
from vouchguard.workspace import store

_REFERRAL_KEY = ["referral_id"]
_VERDICT_COLUMNS = ["is_business_logic_valid", "fraud_reason"]


def _with_next_version(versions: DataFrame, scan: Scan) -> DataFrame:
    deduplicated = keep_last(versions, [*_REFERRAL_KEY, "updated_at"], ["update_id"])
    return scan(
        deduplicated, _REFERRAL_KEY, ["updated_at"], successor=next_row("updated_at")
    )


def _first_grant_lookup(log_entries: DataFrame) -> Lookup:
    """Build a lookup of each referral's first grant time. Any undated grant yields null, meaning always granted."""
    granted_since = F.expr(
        "if(every(created_at IS NOT NULL), min(created_at), NULL) AS granted_since"
    )
    grants = (
        log_entries.filter(is_grant())
        .groupBy(F.col("user_referral_id").alias("referral_id"))
        .agg(granted_since)
    )
    return Lookup(
        grants.withColumn("is_ever_granted", F.lit(True)),
        "referral_id",
        {"is_ever_granted": False},
    )


def _snapshot_at_each_change(enriched: DataFrame) -> DataFrame:
    """Snapshot each version at its start time and at any payment or first grant within its validity period."""
    change_times_sql = """filter(
        array_distinct(array(updated_at, transaction_at, granted_since)),
        at -> at >= updated_at AND (at < successor.updated_at) IS NOT FALSE)"""
    is_unpaid = F.col("at") < F.col("transaction_at")
    unpaid_defaults = {
        "transaction_status": NO_TRANSACTION,
        "transaction_type": NO_TRANSACTION,
        "transaction_at": None,
    }
    as_of_columns = {
        name: F.when(is_unpaid, default).otherwise(F.col(name))
        for name, default in unpaid_defaults.items()
    }
    as_of_columns["is_reward_granted"] = F.expr(
        "is_ever_granted AND (at >= granted_since) IS NOT FALSE"
    )
    return enriched.withColumn("at", F.explode(F.expr(change_times_sql))).withColumns(
        as_of_columns
    )


@job
def referral_verdict_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each referral's periods of unchanged verdict and reason across its updates, payment and grant.

    History starts at the referral's first dated version, and ``ended_at`` is exclusive. Members, rewards
    and status names use their current values. Each version is evaluated at most three times, regardless
    of the number of log entries.
    """
    tables = load_tables(spark, input_dir, [*VERSIONED_TABLES, *RULE_SOURCES])
    null_columns = dict.fromkeys(
        ["referee_id", "referee_name", "referee_phone", "referral_source"],
        F.expr("string(NULL)"),
    )
    versions = store(
        apply_within_groups(
            dated_versions(tables).withColumns(null_columns),
            _REFERRAL_KEY,
            _with_next_version,
        )
    )
    grants = _first_grant_lookup(tables.pop("user_referral_logs"))
    evaluated = with_verdicts(
        _snapshot_at_each_change(
            enrich_referrals(versions, prepare_lookups(tables), [grants])
        )
    )
    verdicts = store(evaluated.select(*_REFERRAL_KEY, "at", *_VERDICT_COLUMNS))
    return apply_within_groups(
        verdicts,
        _REFERRAL_KEY,
        lambda df, scan: build_state_periods(
            df, _REFERRAL_KEY, "at", _VERDICT_COLUMNS, scan
        ),
    )
