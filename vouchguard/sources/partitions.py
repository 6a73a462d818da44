"""Resumable backfills for partitioned Parquet tables, with per-partition reprocessing."""

import logging
import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.sources.files import FileStore

log = logging.getLogger(__name__)

_FINISHED = "_FINISHED"


def _list_partition_files(
    file_store: FileStore, path: str, partition_col: str
) -> dict[str, set[str]]:
    """Return the file names in each partition, keyed by partition value."""
    prefix = f"{partition_col}="
    partition_dirs = (
        name for name in file_store.listing(path) if name.startswith(prefix)
    )
    return {
        name.removeprefix(prefix): set(file_store.listing(f"{path}/{name}"))
        for name in partition_dirs
    }


def backfill(
    spark: SparkSession,
    build_df: Callable[[list[str]], DataFrame],
    path: str,
    partition_col: str,
    fingerprints: Mapping[str, str],
    reprocess: Collection[str] = (),
) -> DataFrame:
    """Write incomplete partitions and those in ``reprocess``, then return the stored table.

    ``build_df`` receives the partition values to skip, so it can avoid computing their rows.
    ``partition_col`` must be a non-null, low-cardinality column of path-safe values, such as months.
    A partition is complete once it has a marker file, which is written after its data and removed
    when the partition is overwritten. The marker name includes the partition's fingerprint, a
    path-safe string, and is stale if that no longer matches ``fingerprints``. All pending partitions
    are written in one pass.
    """
    if invalid_values := [
        value for value in reprocess if not re.fullmatch(r"[\w+-]+", value)
    ]:
        raise ValueError(f"Not usable as partition labels: {invalid_values}")

    def get_marker(value: str) -> str:
        return f"{_FINISHED}-{fingerprints.get(value, 'empty')}"

    file_store = FileStore(spark, path)
    existing = _list_partition_files(file_store, path, partition_col)
    skipped = sorted(
        value
        for value, files in existing.items()
        if get_marker(value) in files and value not in reprocess
    )

    df = build_df(skipped).filter(~F.col(partition_col).isin(skipped))
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_col
    )

    pending = {
        value: files
        for value, files in _list_partition_files(
            file_store, path, partition_col
        ).items()
        if value not in skipped
    }
    for value, files in pending.items():
        partition_dir = f"{path}/{partition_col}={value}"
        if files == existing.get(value):
            # Dynamic partition overwrite skips partitions that no longer have rows, so clear them explicitly.
            df.drop(partition_col).limit(0).write.parquet(
                partition_dir, mode="overwrite"
            )
        file_store.write(f"{partition_dir}/{get_marker(value)}")
    log.info(
        "Wrote %d partitions to %s and left %d as they were",
        len(pending),
        path,
        len(skipped),
    )
    return spark.read.schema(df.schema).parquet(path)
