"""Load tables by name from a directory that stores each as ``<name>.parquet`` or ``<name>.csv``.

Either format may be a single file or a directory of files.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vouchguard.operators.cleaning import normalize_nulls
from vouchguard.sources.catalog import get_declared_schema
from vouchguard.sources.csv_files import read_csv
from vouchguard.sources.files import FileStore
from vouchguard.workspace import run_concurrently

log = logging.getLogger(__name__)

# Comma-separated names of the tables whose CSV fields may contain line breaks.
MULTILINE_TABLES_SETTING = "spark.vouchguard.csv.lineBreaksIn"

Tables = dict[str, DataFrame]


class MissingSourceError(FileNotFoundError):
    """Raised when required source tables are missing."""

    def __init__(self, names: Collection[str], location: str) -> None:
        super().__init__(f"Missing in {location}: {', '.join(sorted(names))}")


def check_tables_exist(
    found: Collection[str],
    required: Collection[str],
    optional: Collection[str],
    location: str,
) -> None:
    """Raise an error listing all missing required tables, and warn about missing optional ones."""
    if missing := set(required).difference(found):
        raise MissingSourceError(missing, location)
    for name in sorted(set(optional).difference(found)):
        log.warning("Skipping %s, which is missing in %s", name, location)


def locate_tables(
    spark: SparkSession,
    input_dir: str,
    required: Collection[str],
    optional: Collection[str] = (),
) -> dict[str, str]:
    """Return the path of each table found, preferring Parquet when both formats exist."""
    file_store = FileStore(spark, input_dir)
    paths = {}
    for name in [*required, *optional]:
        if path := next(
            filter(
                file_store.exists,
                (f"{input_dir}/{name}.parquet", f"{input_dir}/{name}.csv"),
            ),
            None,
        ):
            paths[name] = path
    check_tables_exist(paths, required, optional, input_dir)
    return paths


def _read_table(
    spark: SparkSession, path: str, schema: StructType | None, line_breaks: bool
) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(spark, path, schema, line_breaks)
    return spark.read.load(path, "parquet", schema)


def read_tables(
    spark: SparkSession,
    input_dir: str,
    required: Collection[str] = (),
    optional: Collection[str] = (),
    declared: bool = True,
    line_breaks_in: Collection[str] = (),
) -> Tables:
    """Read tables without normalizing their null markers.

    Tables use their declared schemas. If ``declared`` is false or a table isn't in the catalog, its
    schema is read from the Parquet files or inferred from the CSV files. Multiline CSV records are
    supported only for tables listed in ``line_breaks_in`` or the session's ``MULTILINE_TABLES_SETTING``.
    """
    paths = locate_tables(spark, input_dir, required, optional)
    multiline_tables = {
        *line_breaks_in,
        *map(str.strip, spark.conf.get(MULTILINE_TABLES_SETTING, "").split(",")),
    }
    read_tasks = [
        partial(
            _read_table,
            spark,
            path,
            get_declared_schema(name) if declared else None,
            name in multiline_tables,
        )
        for name, path in paths.items()
    ]
    return dict(zip(paths, run_concurrently(spark, read_tasks), strict=True))


def load_tables(
    spark: SparkSession,
    input_dir: str,
    required: Collection[str] = (),
    optional: Collection[str] = (),
) -> Tables:
    """Read tables with their declared schemas and convert null markers to nulls."""
    return {
        name: normalize_nulls(df)
        for name, df in read_tables(spark, input_dir, required, optional).items()
    }


def load_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Load a single required table using :func:`load_tables`."""
    return load_tables(spark, input_dir, [name])[name]
