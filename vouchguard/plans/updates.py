"""Upsert nightly referral updates, audit them incrementally and report the resulting changes.

A referral's current version is the one with the latest ``updated_at``, with ties broken by the highest
``update_id``. Nulls sort lowest in both, and the original row has a null ``update_id``. Since this takes
a maximum, the merge is idempotent and independent of how updates are batched or ordered.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.operators.dedupe import keep_last
from vouchguard.operators.joins import enrich, lookup_join
from vouchguard.operators.scans import Scan, apply_within_groups
from vouchguard.operators.temporal import as_of_join, build_state_periods
from vouchguard.plans.cleaning import is_grant
from vouchguard.plans.enrichment import (
    RULE_SOURCES,
    enrich_referrals,
    prepare_lookups,
    status_lookup,
)
from vouchguard.plans.report import (
    REPORT_COLUMNS,
    REPORT_NUMBER,
    numbered_rows,
    assign_report_numbers,
)
from vouchguard.plans.verdicts import is_successful, with_verdicts
from vouchguard.registry import job
from vouchguard.sources.catalog import SOURCES
from vouchguard.sources.loading import Tables, load_tables
from vouchguard.sources.tables import KeyedTable, write_table
from vouchguard.workspace import resolve_output_path, store

VERSION_COLUMNS = ["updated_at", "update_id"]
VERSIONED_TABLES = ("user_referrals", "referral_updates")


def as_initial_versions(referrals: DataFrame) -> DataFrame:
    """Add a null ``update_id`` to mark referrals as initial versions."""
    return referrals.withColumn("update_id", F.lit(None).cast("bigint"))


def select_newer_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each referral's latest update if it is newer than the current version or the referral is new.

    The ``replaced`` struct holds the non-key columns of ``current``, and is null for a new referral.
    """
    latest_updates = keep_last(
        updates.drop("exported_at"), ["referral_id"], VERSION_COLUMNS
    )
    existing = current.select(
        "referral_id", F.struct(*current.drop("referral_id").columns).alias("replaced")
    )
    is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
        *(f"replaced.{name}" for name in VERSION_COLUMNS)
    )
    return lookup_join(
        latest_updates, existing, ["referral_id"], spread_by="referral_id"
    ).filter(is_newer)


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert newer updates into the stored referrals table in a single commit."""
    is_new = F.isnull("replaced") | (F.col("replaced.action") == "inserted")
    action = F.when(is_new, "inserted").otherwise("updated")
    table.commit(
        table.next_number(),
        select_newer_updates(table.read(), updates).withColumn("action", action),
    )


def split_into_arrival_batches(updates: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split updates into ``batches`` ranges of ``update_id``, some of which may be empty."""
    min_id, max_id = (
        updates.agg(F.min("update_id"), F.max("update_id")).fillna(0).first()
    )
    for start, end in pairwise(
        min_id + (max_id + 1 - min_id) * index // batches
        for index in range(batches + 1)
    ):
        yield (
            updates.filter(F.col("update_id").between(start, end - 1))
            if start < end
            else updates.limit(0)
        )


def dated_versions(tables: Tables) -> DataFrame:
    """Return all original and exported referral versions with a non-null ``updated_at``."""
    versions = as_initial_versions(tables["user_referrals"]).unionByName(
        tables["referral_updates"].drop("exported_at")
    )
    return versions.filter("updated_at IS NOT NULL")


def _get_dated_statuses(tables: Tables) -> DataFrame:
    return dated_versions(tables).select(
        "referral_id", *VERSION_COLUMNS, "user_referral_status_id"
    )


def _latest_status_per_timestamp(versions: DataFrame) -> DataFrame:
    """Deduplicate statuses by referral and ``updated_at``, keeping the highest ``update_id``."""
    return keep_last(versions, ["referral_id", "updated_at"], ["update_id"]).drop(
        "update_id"
    )


def _build_status_periods(versions: DataFrame, scan: Scan) -> DataFrame:
    periods = build_state_periods(
        _latest_status_per_timestamp(versions),
        ["referral_id"],
        "updated_at",
        ["user_referral_status_id"],
        scan,
    )
    return periods.withColumnsRenamed(
        {"started_at": "valid_from", "ended_at": "valid_to"}
    )


class StoredReport:
    """A persisted audit report that refreshes incrementally, without re-auditing or renumbering unchanged rows.

    Each row stores the referral version it was evaluated on, so one commit updates both report and version.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Tables) -> None:
        """Open the table, initialising it with a full audit of ``user_referrals`` if it is new."""
        self._cleaned = prepare_lookups(tables)
        self._table = KeyedTable(spark, path, ["referral_id"])
        if not self._table.has(0):
            referrals = tables["user_referrals"]
            self._table.commit(
                0,
                self._judge(
                    as_initial_versions(referrals), assign_report_numbers(referrals)
                ),
            )

    def _judge(self, versions: DataFrame, report_numbers: DataFrame) -> DataFrame:
        return numbered_rows(
            versions.withColumn("version", F.struct(*VERSION_COLUMNS)),
            self._cleaned,
            report_numbers,
            "version",
        )

    def refresh(self, updates: DataFrame) -> None:
        """Audit and upsert changed and new referrals. New referrals are numbered after existing ones."""
        report = self._table.read()
        changes = store(
            select_newer_updates(
                report.select("referral_id", REPORT_NUMBER, "version.*"), updates
            )
        )
        if changes.isEmpty():
            return
        (max_number,) = report.agg(F.max(REPORT_NUMBER)).first()
        new_numbers = assign_report_numbers(
            changes.filter("replaced IS NULL"), start=(max_number or 0) + 1
        )
        existing_numbers = changes.filter("replaced IS NOT NULL").select(
            "referral_id", f"replaced.{REPORT_NUMBER}"
        )
        self._table.commit(
            self._table.next_number(),
            self._judge(changes, existing_numbers.unionByName(new_numbers)),
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._table.read().select(REPORT_NUMBER, *REPORT_COLUMNS)


@job
def referral_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert exported updates into the stored referrals, keeping the latest version of each.

    The table ``<output_dir>/referrals`` is initialised from user_referrals. Updates are applied in arrival
    order as ``batches`` commits; an interrupted run leaves the table at its last commit.
    """
    tables = load_tables(spark, input_dir, VERSIONED_TABLES)
    table = KeyedTable(
        spark, resolve_output_path(spark, output_dir, "referrals"), ["referral_id"]
    )
    table.commit(
        0,
        as_initial_versions(tables["user_referrals"]).withColumn(
            "action", F.lit("kept")
        ),
    )
    for updates in split_into_arrival_batches(tables["referral_updates"], batches):
        merge_updates(table, updates)
    return table.read()


@job
def audit_incremental_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring the report in ``<output_dir>/current_report`` up to date, judging only changed and new referrals."""
    tables = load_tables(spark, input_dir, [*SOURCES, "referral_updates"])
    report = StoredReport(
        spark, resolve_output_path(spark, output_dir, "current_report"), tables
    )
    report.refresh(tables["referral_updates"])
    return report.read()


@job
def audit_verdict_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return referrals that are new, cleared, flagged or have a different fraud reason after the updates.

    Only referrals with a newer update are evaluated. Old and new versions share one pass over the lookups.
    """
    tables = load_tables(spark, input_dir, [*VERSIONED_TABLES, *RULE_SOURCES])
    changes = store(
        select_newer_updates(
            as_initial_versions(tables["user_referrals"]), tables["referral_updates"]
        )
    )
    old_versions = changes.filter("replaced IS NOT NULL").select(
        "referral_id", "replaced.*"
    )
    evaluated = with_verdicts(
        enrich_referrals(
            old_versions.unionByName(changes.drop("replaced")), prepare_lookups(tables)
        )
    )
    verdicts = evaluated.groupBy("referral_id").agg(
        *(
            F.max(F.when(version_filter, F.col(source_column))).alias(
                f"{prefix}_{name}"
            )
            for prefix, version_filter in (
                ("old", F.isnull("update_id")),
                ("new", F.isnotnull("update_id")),
            )
            for name, source_column in (
                ("valid", "is_business_logic_valid"),
                ("reason", "fraud_reason"),
            )
        )
    )
    change_type = (
        F.when(F.isnull("old_valid"), "new")
        .when(F.col("new_valid"), "cleared")
        .when(F.col("old_valid"), "flagged")
        .otherwise("reason_changed")
    )
    changed_verdicts = verdicts.filter(
        "old_valid IS NULL OR old_reason IS DISTINCT FROM new_reason"
    )
    return changed_verdicts.select(
        "referral_id", change_type.alias("change"), *verdicts.columns[1:]
    )


@job
def referral_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 referral status history to ``<output_dir>/status_history``; ``valid_to`` is exclusive."""
    versions = _get_dated_statuses(load_tables(spark, input_dir, VERSIONED_TABLES))
    history = apply_within_groups(versions, ["referral_id"], _build_status_periods)
    return write_table(
        history, resolve_output_path(spark, output_dir, "status_history")
    )


@job
def status_at_grant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the referral status as of each grant, to find rewards paid too early or too late."""
    tables = load_tables(
        spark,
        input_dir,
        [*VERSIONED_TABLES, "user_referral_logs", "user_referral_statuses"],
    )
    grant_logs = tables["user_referral_logs"].filter(is_grant())
    grants = (
        grant_logs.selectExpr(
            "id AS log_id", "user_referral_id", "created_at AS granted_at"
        )
        .dropna()
        .distinct()
    )
    column_renames = {"referral_id": "user_referral_id", "updated_at": "version_at"}
    versions = _latest_status_per_timestamp(
        _get_dated_statuses(tables)
    ).withColumnsRenamed(column_renames)
    grant_statuses = as_of_join(
        grants, versions, ["user_referral_id"], "granted_at", "version_at"
    )
    enriched = enrich(
        grant_statuses,
        [status_lookup(tables["user_referral_statuses"])],
        fact_key="log_id",
    )
    return enriched.select(
        *grant_statuses.columns, is_successful().alias("was_successful")
    )
