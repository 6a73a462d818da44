"""Streaming jobs for referrals, their payments and their updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.times import DAY, utc_month
from vouchguard.operators.joins import enrich, lookup_join, union_all
from vouchguard.operators.skew import is_broadcastable, reusable
from vouchguard.plans.cleaning import LOOKUP_KEYS
from vouchguard.plans.enrichment import prepare_lookups, status_lookup
from vouchguard.plans.report import build_report_rows
from vouchguard.plans.updates import (
    VERSION_COLUMNS,
    as_initial_versions,
    select_newer_updates,
)
from vouchguard.registry import job
from vouchguard.sources.loading import load_tables
from vouchguard.sources.tables import BatchTable, KeyedTable, create_literal_df
from vouchguard.streaming.runner import (
    build_isin_filter,
    run_stream_to_table,
    run_stream,
    read_table_stream,
    with_bucket,
)
from vouchguard.workspace import resolve_output_path, run_concurrently


@job
def stream_referral_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit referrals as they arrive and append them, without row numbers, to ``<output_dir>/live_report``.

    The other six sources are static lookups, cleaned once at startup and refreshed only on restart.
    """
    job_dir = resolve_output_path(spark, output_dir, "live_report")
    lookups = prepare_lookups(load_tables(spark, input_dir, LOOKUP_KEYS))
    reusable_dfs = run_concurrently(
        spark, [partial(reusable, df) for df in lookups.values()]
    )
    static_lookups = dict(zip(lookups, reusable_dfs, strict=True))
    referrals_df = read_table_stream(spark, input_dir, "user_referrals")
    report_table = BatchTable(spark, f"{job_dir}/report")
    run_stream_to_table(
        referrals_df,
        job_dir,
        report_table,
        prepare=lambda batch_df, _: build_report_rows(batch_df, static_lookups),
    )
    return (
        report_table.read()
        if report_table.has(0)
        else build_report_rows(
            create_literal_df(spark, [], referrals_df.schema), static_lookups
        )
    )


@job
def stream_referrer_burst_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_referrals: int = 3,
) -> DataFrame:
    """Flag referrers with at least ``min_referrals`` referrals in an hour, in ``<output_dir>/burst_alerts``.

    The one-hour windows slide every 15 minutes, aligned to UTC. Late referrals update their windows' alerts.
    """
    job_dir = resolve_output_path(spark, output_dir, "burst_alerts")
    updates_df = (
        read_table_stream(spark, input_dir, "user_referrals")
        .filter("referrer_id IS NOT NULL AND referral_at IS NOT NULL")
        .groupBy("referrer_id", F.window("referral_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("referrals"),
            F.min("referral_at").alias("first"),
            F.max("referral_at").alias("last"),
        )
        .filter(F.col("referrals") >= min_referrals)
        .selectExpr(
            "referrer_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "referrals",
            "first AS first_referral_at",
            "last AS last_referral_at",
        )
    )
    alerts_table = KeyedTable(
        spark, f"{job_dir}/alerts", ["referrer_id", "window_start"], updates_df.schema
    )
    run_stream_to_table(updates_df, job_dir, alerts_table)
    return alerts_table.read()


def _match_new_arrivals(
    new_df: DataFrame, history_df: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Return new referral-payment matches. Rows without a ``referral_id`` are payments and may be duplicated."""
    arrivals_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        history_df.withColumn("is_new", F.lit(False))
    )
    referrals_df = arrivals_df.filter("referral_id IS NOT NULL")
    payments_df = (
        arrivals_df.filter("referral_id IS NULL")
        .groupBy("transaction_id")
        .agg(F.min("at").alias("paid_at"), F.every("is_new").alias("is_new_payment"))
    )
    return (
        lookup_join(
            referrals_df,
            payments_df,
            ["transaction_id"],
            spread_by="referral_id",
            how="inner",
        )
        .filter("is_new OR is_new_payment")
        .filter(F.abs(F.col("paid_at") - F.col("at")) <= max_gap_micros)
        .selectExpr(
            "referral_id",
            "transaction_id",
            "timestamp_micros(at) AS referral_at",
            "timestamp_micros(paid_at) AS transaction_at",
            "paid_at < at AS is_before",
        )
        .withColumn(
            "same_month", utc_month("referral_at") == utc_month("transaction_at")
        )
    )


@job
def stream_referral_payment_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    within_days: int = 31,
) -> DataFrame:
    """Match referrals to payments regardless of arrival order, writing to ``<output_dir>/payment_matches``.

    Spark's stream-stream join is prone to skew: all referrals for a transaction ID would go to one task.
    Instead, both sides are stored, and each micro-batch is joined to the stored rows in the same hash
    buckets and in the same or adjacent time periods.
    """
    job_dir = resolve_output_path(spark, output_dir, "payment_matches")
    max_gap_micros = within_days * DAY
    referrals_df = read_table_stream(spark, input_dir, "user_referrals").selectExpr(
        "referral_id", "transaction_id", "unix_micros(referral_at) AS at"
    )
    payments_df = read_table_stream(spark, input_dir, "paid_transactions").selectExpr(
        "transaction_id", "unix_micros(transaction_at) AS at"
    )
    arrivals_df = with_bucket(
        union_all([referrals_df.dropna(), payments_df.dropna()]), "transaction_id"
    )
    arrivals_df = arrivals_df.withColumn(
        "period", F.expr(f"int(at div {max(max_gap_micros, DAY)})")
    )
    arrivals_table = BatchTable(
        spark, f"{job_dir}/arrivals", arrivals_df.schema, sorted_by=["period", "bucket"]
    )
    matches_table = BatchTable(spark, f"{job_dir}/matches")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods_df = batch_df.selectExpr(
            "explode(sequence(period - 1, period + 1)) AS period"
        )
        is_candidate = (
            build_isin_filter(periods_df, "period")
            & build_isin_filter(batch_df, "bucket")
            if batch_id
            else None
        )
        candidates_df = arrivals_table.read(before=batch_id, only=is_candidate)
        if is_broadcastable(batch_df):
            candidates_df = candidates_df.join(
                F.broadcast(batch_df), "transaction_id", "left_semi"
            )
        matches_table.commit(
            batch_id, _match_new_arrivals(batch_df, candidates_df, max_gap_micros)
        )

    run_stream_to_table(arrivals_df, job_dir, arrivals_table, then=match_batch)
    return (
        matches_table.read()
        if matches_table.has(0)
        else _match_new_arrivals(
            arrivals_table.read(), arrivals_table.read(), max_gap_micros
        )
    )


def _update_status_counts(
    versions_df: DataFrame, previous_counts_df: DataFrame | None = None
) -> DataFrame:
    """Increment the status count for each new version and decrement it for each replaced version."""
    deltas_df = versions_df.selectExpr(
        "stack(2, referral_status, update_id, 1L, replaced.referral_status, replaced.update_id, -1L)"
        " AS (referral_status, update_id, referrals)"
    ).selectExpr(
        "referral_status",
        "referrals",
        "if(update_id IS NULL, 0, referrals) AS from_updates",
    )
    return (
        (
            deltas_df
            if previous_counts_df is None
            else deltas_df.unionByName(previous_counts_df)
        )
        .groupBy("referral_status")
        .agg(
            F.sum("referrals").alias("referrals"),
            F.sum("from_updates").alias("from_updates"),
        )
        .filter("referral_status IS NOT NULL AND referrals > 0")
    )


@job
def stream_status_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain referral counts per status in ``<output_dir>/status_counts`` as updates arrive.

    Commit 0 holds the initial counts from user_referrals. Each micro-batch commits new counts by applying
    deltas for the referrals it updates. It reads only their buckets and avoids a full recount.
    """
    job_dir = resolve_output_path(spark, output_dir, "status_counts")
    tables = load_tables(spark, input_dir, ["user_referrals", "user_referral_statuses"])
    statuses = status_lookup(tables["user_referral_statuses"])
    versions_table = KeyedTable(
        spark, f"{job_dir}/versions", ["referral_id"], sorted_by=["bucket"]
    )
    counts_table = BatchTable(spark, f"{job_dir}/counts")

    def with_status(df: DataFrame) -> DataFrame:
        enriched_df = enrich(df, [statuses], fact_key="referral_id").select(
            "referral_id", *VERSION_COLUMNS, "referral_status"
        )
        return with_bucket(enriched_df, "referral_id")

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        commit_id = batch_id + 1
        current_df = versions_table.read(
            before=commit_id,
            only=build_isin_filter(with_bucket(batch_df, "referral_id"), "bucket"),
        )
        upserted_df = versions_table.commit(
            commit_id,
            select_newer_updates(current_df.drop("bucket"), with_status(batch_df)),
        )
        counts_table.commit(
            commit_id, _update_status_counts(upserted_df, counts_table.batch(batch_id))
        )

    null_version = F.when(F.lit(False), F.struct(*VERSION_COLUMNS, "referral_status"))
    initial_df = with_status(as_initial_versions(tables["user_referrals"])).withColumn(
        "replaced", null_version
    )
    counts_table.commit(0, _update_status_counts(versions_table.commit(0, initial_df)))
    run_stream(
        read_table_stream(spark, input_dir, "referral_updates"), job_dir, apply_updates
    )
    return counts_table.batch(counts_table.next_number() - 1)
