"""Read tables as streams and run a handler on each micro-batch with effectively exactly-once semantics.

Late rows are never dropped, so state is unbounded and is stored in RocksDB rather than on the heap.
Handlers commit to tables under the micro-batch ID, which makes replay after a restart idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vouchguard.operators.cleaning import normalize_nulls
from vouchguard.session import default_settings
from vouchguard.sources.catalog import get_declared_schema
from vouchguard.sources.files import FileStore
from vouchguard.sources.loading import MissingSourceError
from vouchguard.sources.tables import BatchTable

# Maximum number of files per micro-batch from each stream. If unset, all available files are read.
FILES_PER_BATCH_SETTING = "spark.vouchguard.stream.filesPerBatch"

# Trigger interval for a long-running job, such as "1 minute". If unset, it processes available files and stops.
INTERVAL_SETTING = "spark.vouchguard.stream.interval"

# Stored rows are hash-bucketed by key, so a micro-batch reads only the buckets that contain its keys.
_NUM_BUCKETS = 16384

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], object]


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that applies the session's files-per-batch limit."""
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_table_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream with its declared schema, converting null markers to nulls."""
    if not FileStore(spark, input_dir).exists(f"{input_dir}/{name}.parquet"):
        raise MissingSourceError([f"{name}.parquet"], input_dir)
    # Use a glob because a file stream requires a directory or pattern, and the table may be a single file.
    return normalize_nulls(
        create_stream_reader(spark)
        .schema(get_declared_schema(name))
        .parquet(f"{input_dir}/{name}.{{parquet}}")
    )


def with_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``bucket`` column by hashing ``key``."""
    return rows.withColumn(
        "bucket", F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS)).cast("int")
    )


def build_isin_filter(rows: DataFrame, column: str) -> Column:
    """Build an ``IN`` filter for predicate pushdown from the distinct values of an integer column in ``rows``.

    The values are collected to the driver, so the column must have low cardinality, like buckets or calendar hours.
    """
    (values,) = rows.select(
        F.array_join(F.collect_set(column).cast("array<string>"), ", ")
    ).first()
    return F.expr(f"{column} IN ({values or 'NULL'})")


def run_stream(stream_df: DataFrame, job_dir: str, handler: BatchHandler) -> None:
    """Call ``handler`` on each micro-batch's new or updated rows, checkpointing to ``<job_dir>/progress``."""
    spark = stream_df.sparkSession
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode("update")
        .trigger(**trigger)
    )
    with default_settings(spark, _STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{job_dir}/progress")
    query.awaitTermination()


def run_stream_to_table(
    stream_df: DataFrame,
    job_dir: str,
    table: BatchTable,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    then: BatchHandler | None = None,
) -> None:
    """Commit each micro-batch to a table. ``prepare`` transforms it first; ``then`` receives the committed batch."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark updates its state store only if the batch is evaluated, even when it is already committed.
            batch_df.write.format("noop").mode("append").save()
        committed_df = table.commit(
            batch_id, prepare(batch_df, batch_id) if prepare else batch_df
        )
        if then:
            then(committed_df, batch_id)

    run_stream(stream_df, job_dir, commit_batch)
