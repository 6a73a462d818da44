"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Protocol, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vouchguard.session import default_settings
from vouchguard.sources.files import FileStore
from vouchguard.sources.tables import COMPRESSION_CODEC, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Only set inside a temporary_stages block.
_STAGE_FOLDER_SETTING = "spark.vouchguard.stageFolder"

# Without this, shuffle files stay on executor disks until JVM garbage collection runs.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


class Materializer(Protocol):
    """A callable that materializes a DataFrame and returns the stored copy, like :func:`store`."""

    def __call__(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame: ...


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, and use it as the checkpoint directory if none is set.

    Only local sessions fall back to a temporary folder when none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = Path(tempfile.mkdtemp(prefix="vouchguard-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}"


def generate_unique_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a new, unique path in the shared folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, or under a unique folder if none is given."""
    return f"{output_dir or generate_unique_path(spark)}/{name}"


def store(
    rows: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, enabling size statistics and column pruning.

    A job's result may still read the files, so they are retained unless written within :func:`temporary_stages`.
    """
    spark = rows.sparkSession
    parent = spark.conf.get(_STAGE_FOLDER_SETTING, None) or _get_application_folder(
        spark
    )
    return write_table(rows, f"{parent}/stage-{uuid.uuid4().hex}", partition_by, codec)


def store_compact(rows: DataFrame) -> DataFrame:
    """Like :func:`store`, but use a compression codec suited to data that is mostly IDs and hashes."""
    return store(rows, codec=COMPRESSION_CODEC)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of :func:`store` to preserve partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that :func:`store` wrote inside the block. Consume results before exiting."""
    parent = _get_application_folder(spark)
    with FileStore(spark, parent).working_folder(parent) as folder:
        with default_settings(spark, {_STAGE_FOLDER_SETTING: folder}):
            yield


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :class:`Materializer` for iterative computations and delete its files on exit.

    Each step's shuffle files are cleaned up as soon as the step is materialized.
    """
    parent = _get_application_folder(spark)
    step_counter = itertools.count()
    with FileStore(spark, parent).working_folder(parent) as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda rows, partition_by=(): write_table(
            rows, f"{folder}/{next(step_counter)}", partition_by
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones don't leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
