"""Directory operations using the Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark is configured for. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def version(self) -> str:
        """Return a hash of the paths, sizes and modification times of all files at or below this path."""
        file_iterator = self._system.listFiles(self._path, True)
        file_metadata = []
        while file_iterator.hasNext():
            status = file_iterator.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()[:16]

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        if not self.exists():
            return []
        # Join the paths in the JVM, because fetching entries individually costs several Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        return sorted(f",{joined_paths}".split(f",{self.qualified}/")[1:])

    def add_file(self, name: str, content: bytes) -> None:
        with closing(
            self._system.create(self._make_path(self._path, name), False)
        ) as stream:
            stream.write(content)

    def rename_child(self, old_name: str, new_name: str) -> None:
        """Rename a child, or move a full path into this directory. Raise ``OSError`` if the target already exists."""
        source = self._make_path(self._path, old_name)
        target = self._make_path(self._path, new_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(
                f"could not rename {old_name} to {new_name} in {self.qualified}"
            )
