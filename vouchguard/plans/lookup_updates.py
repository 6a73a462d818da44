"""Incrementally refresh a stored report from nightly exports of changed members, payments and log entries.

Member records and payments are upserted as whole rows, keeping the highest ``update_id``; log entries are
append-only. The result is therefore independent of how updates are batched, ordered or replayed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.operators.dedupe import keep_last
from vouchguard.operators.joins import Lookup, enrich_wide, lookup_join
from vouchguard.operators.numbering import NumberedTable
from vouchguard.operators.sieve import sieve
from vouchguard.operators.skew import is_broadcastable, reusable
from vouchguard.plans.cleaning import is_grant
from vouchguard.plans.enrichment import prepare_lookups, referred_lead_id
from vouchguard.plans.report import REPORT_NUMBER, numbered_rows, assign_report_numbers
from vouchguard.plans.updates import (
    VERSION_COLUMNS,
    as_initial_versions,
    split_into_arrival_batches,
    select_newer_updates,
)
from vouchguard.registry import job
from vouchguard.sources.catalog import LOOKUP_UPDATES, SOURCES, key_column
from vouchguard.sources.loading import Tables, load_tables
from vouchguard.sources.tables import KeyedTable
from vouchguard.workspace import resolve_output_path, run_concurrently, store_compact

# Join keys for each updatable source: (source column, matching referral column).
_REFERENCES = {
    "user_logs": ("user_id", "referrer_id"),
    "paid_transactions": ("transaction_id", "transaction_id"),
    "user_referral_logs": ("user_referral_id", "referral_id"),
}


def _filter_affected_referrals(
    referrals: DataFrame, changed_keys: Sequence[Lookup]
) -> DataFrame:
    """Return the referrals that reference any of the changed keys."""
    if not all(is_broadcastable(lookup.table) for lookup in changed_keys):
        referrals = sieve(
            referrals,
            {lookup.on: lookup.table.select(lookup.on) for lookup in changed_keys},
        )
    flagged = enrich_wide(referrals, changed_keys, fact_key="referral_id")
    return flagged.filter(F.coalesce(*_REFERENCES)).select(referrals.columns)


class RefreshedReport:
    """Audit report for a fixed set of referrals, stored in ``<folder>/report`` alongside the changed lookup rows.

    Refresh ``n`` commits batch ``n`` of each lookup's changes first and the re-evaluated referrals last.
    """

    def __init__(self, spark: SparkSession, folder: str, sources: Tables) -> None:
        """Open the tables and, if the report is new, run an initial audit of the original sources."""
        self._spark = spark
        self._sources = sources
        self._changes = {
            name: KeyedTable(spark, f"{folder}/{name}", [key_column(name)])
            for name in _REFERENCES
        }
        self._report = NumberedTable(spark, f"{folder}/report", REPORT_NUMBER)
        if not self._report.has(0):
            referrals = sources["user_referrals"]
            self._report.commit(
                0,
                numbered_rows(
                    referrals,
                    prepare_lookups(sources),
                    assign_report_numbers(referrals),
                ),
            )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._report.read()

    def refresh(self, updates: Tables) -> None:
        """Apply updates keyed by source name, completing any interrupted refresh first."""
        batch_id = self._report.next_number() - 1
        if any(table.has(batch_id) for table in self._changes.values()):
            self._apply(batch_id, updates)
            batch_id += 1
        self._apply(batch_id, updates)

    def _apply(self, batch_id: int, updates: Tables) -> None:
        commits = [
            partial(self._keep_winners, name, batch_id, updates[name])
            for name in _REFERENCES
        ]
        affected, report_numbers = self._affected(
            batch_id, updates, run_concurrently(self._spark, commits)
        )
        affected = store_compact(affected)
        report_numbers = sieve(
            report_numbers, {"referral_id": affected.select("referral_id")}
        )
        self._report.commit(
            batch_id + 1,
            numbered_rows(
                affected, self._lookups_for(affected, batch_id + 1), report_numbers
            ),
        )

    def _lookups_for(self, referrals: DataFrame, refreshes: int) -> Tables:
        """Return the cleaned lookups after ``refreshes`` batches, complete only for these referrals' join keys."""
        filtered_sources = {
            "lead_log": sieve(
                self._sources["lead_log"],
                {"lead_id": referrals.select(referred_lead_id())},
            )
        }
        for name, (lookup_key, referral_key) in _REFERENCES.items():
            originals = sieve(
                self._sources[name], {lookup_key: referrals.select(referral_key)}
            )
            filtered_sources[name] = self._current(name, refreshes, originals).drop(
                "update_id"
            )
        return prepare_lookups(self._sources | filtered_sources)

    def _affected(
        self, batch_id: int, updates: Tables, changed_keys: Sequence[Lookup]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the referrals to re-evaluate and a DataFrame that maps referral IDs to report numbers."""
        report_numbers = self._report.batch(0).select("referral_id", REPORT_NUMBER)
        return (
            _filter_affected_referrals(self._sources["user_referrals"], changed_keys),
            report_numbers,
        )

    def _current(
        self, name: str, refreshes: int, part: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of a source after ``refreshes`` batches, with each row's ``update_id``, if any.

        If ``part`` is given, the changes are applied on top of that subset of the original rows.
        """
        original = as_initial_versions(self._sources[name] if part is None else part)
        key = key_column(name)
        if not refreshes:
            return original
        changed = self._changes[name].read(before=refreshes).select(original.columns)
        if name == "user_referral_logs":
            return original.unionByName(changed)
        return original.join(changed.select(key), key, "left_anti").unionByName(changed)

    def _keep_winners(self, name: str, batch_id: int, updates: DataFrame) -> Lookup:
        """Upsert new rows and newer versions, and return a lookup flagging their previous and current join keys."""
        key, (lookup_key, referral_key) = key_column(name), _REFERENCES[name]
        latest_updates = keep_last(updates.drop("exported_at"), [key], ["update_id"])
        existing = self._current(name, batch_id)
        if name == "user_referral_logs":
            existing = existing.filter("update_id IS NOT NULL")
        existing = existing.selectExpr(
            key, "update_id AS held_update_id", f"{lookup_key} AS held_reference"
        )
        existing = sieve(existing, {key: updates.select(key)}).distinct()
        joined = lookup_join(latest_updates, existing, [key], spread_by=key)
        upserts = joined.filter("(update_id > held_update_id) IS NOT FALSE").drop(
            "held_update_id"
        )
        stored = self._changes[name].commit(batch_id, upserts)
        relevant = stored.filter(is_grant()) if name == "user_referral_logs" else stored
        keys = (
            relevant.select(
                F.explode(F.array(lookup_key, "held_reference")).alias(referral_key)
            )
            .dropna()
            .distinct()
        )
        return Lookup(reusable(keys).withColumn(name, F.lit(True)), referral_key)


class FullyRefreshedReport(RefreshedReport):
    """A :class:`RefreshedReport` that also applies ``user_referrals`` updates, numbering new referrals last."""

    def __init__(self, spark: SparkSession, folder: str, sources: Tables) -> None:
        super().__init__(spark, folder, sources)
        self._changes["user_referrals"] = KeyedTable(
            spark, f"{folder}/user_referrals", ["referral_id"]
        )

    def _affected(
        self, batch_id: int, updates: Tables, changed_keys: Sequence[Lookup]
    ) -> tuple[DataFrame, DataFrame]:
        existing = self._current("user_referrals", batch_id)
        incoming = updates["user_referrals"]
        versions = sieve(
            existing.select("referral_id", *VERSION_COLUMNS),
            {"referral_id": incoming.select("referral_id")},
        )
        upserts = select_newer_updates(versions, incoming).withColumn(
            "is_new", F.isnull("replaced")
        )
        changed = self._changes["user_referrals"].commit(
            batch_id, upserts.drop("replaced")
        )
        lookup_affected = _filter_affected_referrals(existing, changed_keys).join(
            changed.select("referral_id"), "referral_id", "left_anti"
        )
        report_numbers = self._report.read().select("referral_id", REPORT_NUMBER)
        (last_number,) = report_numbers.agg(F.max(REPORT_NUMBER)).first()
        new_numbers = assign_report_numbers(
            changed.filter("is_new"), start=(last_number or 0) + 1
        )
        return lookup_affected.unionByName(changed.drop("is_new")).drop(
            "update_id"
        ), report_numbers.unionByName(new_numbers)


@job
def audit_refresh_from_lookups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refreshes: int = 2,
) -> DataFrame:
    """Refresh the report in ``<output_dir>/refreshed_report`` with member, payment and grant updates.

    Updates are applied in ``refreshes`` batches, in arrival order. Each batch re-evaluates only the referrals
    whose member, payment or grants it changes. Report numbers remain stable.
    """
    tables = load_tables(spark, input_dir, [*SOURCES, *LOOKUP_UPDATES.values()])
    folder = resolve_output_path(spark, output_dir, "refreshed_report")
    report = RefreshedReport(spark, folder, {name: tables[name] for name in SOURCES})
    for batches in zip(
        *(
            split_into_arrival_batches(tables[name], refreshes)
            for name in LOOKUP_UPDATES.values()
        ),
        strict=True,
    ):
        report.refresh(dict(zip(LOOKUP_UPDATES, batches, strict=True)))
    return report.read()


@job
def audit_refresh_all(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the report in ``<output_dir>/live_report`` with referral, member, payment and grant updates.

    Each run evaluates only new or updated referrals and those whose member, payment or grants changed.
    Applying updates is idempotent, and an interrupted run is completed by the next one.
    """
    exports = {"user_referrals": "referral_updates", **LOOKUP_UPDATES}
    tables = load_tables(spark, input_dir, [*SOURCES, *exports.values()])
    folder = resolve_output_path(spark, output_dir, "live_report")
    report = FullyRefreshedReport(
        spark, folder, {name: tables[name] for name in SOURCES}
    )
    report.refresh({source: tables[name] for source, name in exports.items()})
    return report.read()
