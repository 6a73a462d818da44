"""Parquet tables written by full overwrite or by atomic, numbered batch commits."""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vouchguard.operators.dedupe import keep_last
from vouchguard.sources.files import FileStore

_BATCH_PREFIX = "batch"
_SNAPSHOT_PREFIX = "snapshot"

# Codec for tables of IDs and hashes. These have little repetition, so Snappy barely compresses them.
COMPRESSION_CODEC = "zstd"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, so no Python worker is needed."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct)))
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return the stored table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class BatchTable:
    """An append-only table with one directory per batch, numbered from 0. The first batch fixes the schema.

    A batch is visible only once its marker exists in ``_commits``. An interrupted write therefore
    leaves the previous version readable, and commits are idempotent per batch ID. Concurrent writers
    are not supported. ``schema`` is required only to read a table that may have no batches yet.

    Every ``batches_per_snapshot`` batches are compacted into a snapshot, the same number of snapshots
    into a larger one, and so on, so a read opens O(log n) directories after n commits. Files are sorted
    by the ``sorted_by`` columns so that filters on them can skip most Parquet pages.
    """

    _codec: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        sorted_by: Sequence[str] = (),
        batches_per_snapshot: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._sorted_by = sorted_by
        self._batches_per_snapshot = batches_per_snapshot
        self._files = FileStore(spark, path)
        if schema is None and self.has(0):
            self._schema = spark.read.parquet(self._folder(_BATCH_PREFIX, 0)).schema

    def next_number(self) -> int:
        """Return the next batch ID, or 0 for a new table. Uses binary search to avoid a directory listing."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.has(batch_id)
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._files.exists(self._marker(_BATCH_PREFIX, batch_id))

    def commit(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Commit rows under ``batch_id`` unless it is already committed, and return the stored batch."""
        if not self.has(batch_id):
            self._write(_BATCH_PREFIX, batch_id, rows)
        if (span := self._span(batch_id)) > 1 and not self._files.exists(
            self._marker(_SNAPSHOT_PREFIX, batch_id)
        ):
            snapshot_df = self._combine(
                self._folders(batch_id + 1 - span, batch_id + 1), F.lit(True)
            )
            self._write(
                _SNAPSHOT_PREFIX,
                batch_id,
                (
                    snapshot_df.repartitionByRange(*self._sorted_by)
                    if self._sorted_by
                    else snapshot_df
                ),
            )
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan([self._folder(_BATCH_PREFIX, batch_id)])

    def read(self, before: int | None = None, only: Column | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``, as needed to replay that batch.

        Rows that don't match the ``only`` predicate are treated as if they had never been written.
        """
        end = self.next_number() if before is None else before
        return self._combine(
            self._folders(0, end), F.lit(True) if only is None else only
        )

    def _combine(self, paths: Sequence[str], only: Column) -> DataFrame:
        return self._scan(paths).filter(only)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the snapshot ending at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self._batches_per_snapshot) == 0:
            span *= self._batches_per_snapshot
        return span

    def _folders(self, start: int, end: int) -> list[str]:
        """Return the fewest directories that cover batches ``[start, end)``, oldest first."""
        paths = []
        while (batch_id := end - 1) >= start:
            has_snapshot = self._span(batch_id) > 1 and self._files.exists(
                self._marker(_SNAPSHOT_PREFIX, batch_id)
            )
            paths.append(
                self._folder(
                    _SNAPSHOT_PREFIX if has_snapshot else _BATCH_PREFIX, batch_id
                )
            )
            end -= self._span(batch_id) if has_snapshot else 1
        return paths[::-1]

    def _folder(self, prefix: str, batch_id: int) -> str:
        return f"{self._path}/{prefix}-{batch_id:010d}"

    def _marker(self, prefix: str, batch_id: int) -> str:
        return f"{self._path}/_commits/{prefix}-{batch_id:010d}"

    def _write(self, prefix: str, batch_id: int, rows: DataFrame) -> None:
        self._schema = self._schema or rows.schema
        sorted_df = (
            rows.sortWithinPartitions(*self._sorted_by) if self._sorted_by else rows
        )
        writer = sorted_df.select(self._schema.names).write.mode("overwrite")
        writer.parquet(self._folder(prefix, batch_id), compression=self._codec)
        self._files.write(self._marker(prefix, batch_id))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"No batch has been committed to {self._path}")
        if not paths:
            return create_literal_df(self._spark, [], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per non-null key, where each batch is an upsert.

    A commit writes only the changed rows, at most one per key. Readers merge them with the oldest
    directory, so the cost of an upsert is proportional to the number of changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *args: Any,
        **kwargs: Any,
    ) -> None:
        super().__init__(spark, path, *args, **kwargs)
        self._key = list(key)

    def _combine(self, paths: Sequence[str], only: Column) -> DataFrame:
        base_df = self._scan(paths[:1]).filter(only)
        if len(paths) < 2:
            return base_df
        batch_id = F.regexp_extract("_metadata.file_path", r"([0-9]+)/[^/]+\z", 1)
        updates_df = self._scan(paths[1:]).withColumn("_age", batch_id).filter(only)
        unchanged_df = base_df.join(
            updates_df.select(self._key), self._key, "left_anti"
        )
        return (
            keep_last(updates_df, self._key, ["_age"])
            .drop("_age")
            .unionByName(unchanged_df)
        )
