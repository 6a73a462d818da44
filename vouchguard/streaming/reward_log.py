"""Streaming jobs for the reward log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchguard.functions.times import DAY, HOUR
from vouchguard.operators.joins import lookup_join
from vouchguard.plans.cleaning import grant_states, is_denial, is_grant
from vouchguard.plans.enrichment import load_enriched
from vouchguard.plans.verdicts import is_successful
from vouchguard.registry import job
from vouchguard.sources.tables import BatchTable, KeyedTable
from vouchguard.streaming.runner import (
    build_isin_filter,
    run_stream_to_table,
    read_table_stream,
    with_bucket,
)
from vouchguard.workspace import resolve_output_path, scratch, store

_MIN_TIMESTAMP_MICROS = -(2**62)


@job
def stream_reward_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each referral's grant state in ``<output_dir>/reward_state`` as log entries arrive."""
    job_dir = resolve_output_path(spark, output_dir, "reward_state")
    entries_df = read_table_stream(spark, input_dir, "user_referral_logs").filter(
        "user_referral_id IS NOT NULL"
    )
    updates_df = grant_states(entries_df, overall={"last_logged_at": "created_at"})
    states_table = KeyedTable(
        spark, f"{job_dir}/states", ["user_referral_id"], updates_df.schema
    )
    run_stream_to_table(updates_df, job_dir, states_table)
    return states_table.read()


def _build_id_bitmaps(
    entries_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Build a bitmap of the IDs matching each condition, per hour and range of 64 IDs.

    Setting a bit is idempotent, so redelivered entries need no deduplication. Because IDs increase
    over time, the state also has far fewer rows than the log.
    """
    id_mask = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    bitmaps = [
        F.bit_or(F.when(condition, id_mask).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    hour = F.expr(
        f"int((unix_micros(created_at) - pmod(unix_micros(created_at), {HOUR})) div {HOUR}) AS hour"
    )
    return entries_df.groupBy(hour, F.shiftright("id", 6).alias("id_run")).agg(*bitmaps)


@job
def stream_log_hourly_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain deduplicated counts of entries, grants and defects per UTC hour in ``<output_dir>/hourly_counts``."""
    job_dir = resolve_output_path(spark, output_dir, "hourly_counts")
    conditions = {
        "entries": F.lit(True),
        "grants": is_grant(),
        "unclear_flags": ~F.coalesce(is_grant() | is_denial(), F.lit(False)),
        "missing_referrals": F.isnull("user_referral_id"),
    }
    updates_df = _build_id_bitmaps(
        read_table_stream(spark, input_dir, "user_referral_logs").filter(
            "created_at IS NOT NULL"
        ),
        conditions,
    )

    def count_by_hour(bitmaps_df: DataFrame) -> DataFrame:
        hour_start = F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start")
        return bitmaps_df.groupBy(hour_start).agg(
            *(F.sum(F.bit_count(name)).alias(name) for name in conditions)
        )

    bitmaps_table = KeyedTable(
        spark,
        f"{job_dir}/bitmaps",
        ["hour", "id_run"],
        updates_df.schema,
        sorted_by=["hour"],
    )
    counts_table = KeyedTable(
        spark, f"{job_dir}/hours", ["hour_start"], count_by_hour(updates_df).schema
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.commit(
            batch_id,
            count_by_hour(
                bitmaps_table.read(
                    before=batch_id + 1,
                    only=build_isin_filter(batch_df, "hour") if batch_id else None,
                )
            ),
        )

    run_stream_to_table(updates_df, job_dir, bitmaps_table, then=update_counts)
    return counts_table.read()


@job
def stream_overdue_grants(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    allowed_days: int = 7,
) -> DataFrame:
    """Alert on successful referrals with no grant within ``allowed_days`` of their first log entry.

    Deadlines are compared with the log's maximum event time (``clock``). Each micro-batch re-evaluates
    the referrals it has entries for, which may retract an alert, and those whose deadline has just passed.
    Alerts are written to ``<output_dir>/overdue_grants``.
    """
    job_dir = resolve_output_path(spark, output_dir, "overdue_grants")
    key = ["referral_id"]
    successful_df = (
        load_enriched(spark, input_dir, ["user_referral_statuses"])
        .filter(is_successful())
        .select(key)
    )
    monitored_df = store(
        with_bucket(successful_df, "referral_id").sortWithinPartitions("bucket")
    )
    # Entries without a referral still advance event time. Group them under a sentinel ID no referral can have.
    updates_df = (
        read_table_stream(spark, input_dir, "user_referral_logs")
        .filter("created_at IS NOT NULL")
        .groupBy(F.coalesce("user_referral_id", F.lit("")).alias("referral_id"))
        .agg(
            F.min("created_at").alias("first_logged_at"),
            (F.unix_micros(F.min("created_at")) + allowed_days * DAY).alias("due"),
            F.min(F.when(is_grant(), F.col("created_at"))).alias("first_granted_at"),
            F.unix_micros(F.max("created_at")).alias("clock"),
        )
        .transform(with_bucket, "referral_id")
    )
    deadlines_table = KeyedTable(
        spark, f"{job_dir}/deadlines", key, updates_df.schema, sorted_by=["due"]
    )
    event_time_table = BatchTable(
        spark, f"{job_dir}/clock", StructType.fromDDL("clock bigint")
    )
    alerts_table = KeyedTable(
        spark,
        f"{job_dir}/alerts",
        key,
        _get_overdue_alerts(updates_df, clock=0).schema,
        sorted_by=["bucket"],
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        previous_event_time = (
            event_time_table.batch(batch_id - 1).first().clock
            if batch_id
            else _MIN_TIMESTAMP_MICROS
        )
        event_time = (
            event_time_table.commit(
                batch_id,
                batch_df.agg(
                    F.greatest(F.max("clock"), F.lit(previous_event_time)).alias(
                        "clock"
                    )
                ),
            )
            .first()
            .clock
        )
        with scratch(spark) as materialize:
            expired_df = materialize(
                deadlines_table.read(
                    before=batch_id,
                    only=F.col("due").between(previous_event_time, event_time - 1),
                )
            )
            # A late entry can only move a deadline earlier. Any such change was handled in that entry's batch.
            handled_keys_df = (
                alerts_table.read(
                    before=batch_id, only=build_isin_filter(expired_df, "bucket")
                )
                .select(key)
                .union(batch_df.select(key))
            )
            affected_df = materialize(
                batch_df.unionByName(expired_df.join(handled_keys_df, key, "left_anti"))
            )
            candidates_df = monitored_df.filter(
                build_isin_filter(affected_df, "bucket")
            )
            eligible_df = lookup_join(
                affected_df,
                candidates_df,
                key,
                spread_by="referral_id",
                how="left_semi",
            )
            alerts_table.commit(batch_id, _get_overdue_alerts(eligible_df, event_time))

    run_stream_to_table(updates_df, job_dir, deadlines_table, then=update_alerts)
    return alerts_table.read().filter("is_open").drop("is_open", "bucket")


def _get_overdue_alerts(deadlines_df: DataFrame, clock: int) -> DataFrame:
    return deadlines_df.filter(F.col("due") < clock).selectExpr(
        "referral_id",
        "first_logged_at",
        "timestamp_micros(due) AS due_at",
        "first_granted_at AS late_granted_at",
        "(unix_micros(first_granted_at) <= due) IS NOT TRUE AS is_open",
        "bucket",
    )
