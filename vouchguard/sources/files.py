"""File operations on any file system Spark can access: local mounts, HDFS or object stores."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from vouchguard.jvm import hadoop_conf, java_array, java_class


class FileStore:
    """Wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._settings = hadoop_conf(spark)
        self._path = java_class(spark, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def listing(self, directory: str) -> dict[str, int]:
        """Map each entry in a directory to its size in bytes. Return an empty dict if the directory is missing."""
        if not self.exists(directory):
            return {}
        statuses = self._system.listStatus(self._path(directory))
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the file system isn't locally mounted."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def address(self, path: str) -> str:
        """Return an absolute local path or a fully qualified URI, independent of the Hadoop configuration."""
        return (
            self.mounted_path(path)
            or self._system.makeQualified(self._path(path)).toString()
        )

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path(path)).depth()

    def can_concatenate(self, path: str) -> bool:
        """Return whether the path supports :meth:`concatenate`. Object stores don't."""
        return self._system.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def write(self, path: str, text: str = "") -> None:
        """Write a small file, such as a marker or a header."""
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def concatenate(self, target: str, parts: Sequence[str]) -> None:
        """Concatenate part files into a new file without copying their blocks, as supported by HDFS."""
        self.write(target)
        paths = java_array(
            self._spark, self._path, [self._path(part) for part in parts]
        )
        self._system.concat(self._path(target), paths)

    def rename(self, source: str, target: str) -> None:
        """Rename a file, failing if the target already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Couldn't rename {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Move a completed file to its final path, overwriting any existing file."""
        option = java_class(self._spark, "org.apache.hadoop.fs.Options$Rename")
        context_class = java_class(self._spark, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(self._system.getUri(), self._settings)
        context.rename(
            self._path(source),
            self._path(target),
            java_array(self._spark, option, [option.OVERWRITE]),
        )

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory path and delete it on exit. The library deletes nothing else."""
        temp_dir = f"{parent}/work-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
