"""File operations on any Hadoop-compatible file system, using the Spark session's Hadoop configuration."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def _unique_sibling_path(path: str, prefix: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"{prefix}-{uuid.uuid4().hex}"
    )


class FileSystem:
    """Hadoop file system wrapper for operations that ``spark.read`` and ``DataFrame.write`` don't provide."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def entries(self, directory: str) -> list[FileEntry]:
        """List the contents of ``directory`` sorted by name, excluding entries that Spark treats as hidden."""
        fs, hadoop_path = self._locate(directory)
        all_entries = (
            FileEntry(status.getPath().toString(), status.getLen())
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last path by name that matches a glob, without fetching the other matches from the JVM."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def estimated_size(self, uris: Sequence[str], max_samples: int = 50) -> float:
        """Estimate the total size of the files in bytes by sampling at most ``max_samples`` of them."""
        sampled_paths = [
            self._path(self._gateway.jvm.java.net.URI(uri))
            for uri in uris[:: len(uris) // max_samples + 1]
        ]
        sizes = [
            path.getFileSystem(self._configuration).getFileStatus(path).getLen()
            for path in sampled_paths
        ]
        return sum(sizes) * len(uris) / max(len(sizes), 1)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        fs, hadoop_path = self._locate(target)
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self._configuration
        )
        context.rename(self._path(source), hadoop_path, options)

    @contextmanager
    def create(self, path: str, replace: bool = False) -> Iterator[JavaObject]:
        """Yield an output stream to a temporary file that is atomically renamed to ``path`` on success.

        Fails if ``path`` exists at rename time, unless ``replace`` is set.
        """
        temp_path = _unique_sibling_path(path, "_pending")
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            yield stream
        finally:
            stream.close()
        self.rename(temp_path, path, replace)

    @contextmanager
    def workspace_beside(self, path: str) -> Iterator[str]:
        """Yield a hidden sibling directory path for staging a file to be renamed to ``path``. It is deleted on exit."""
        staging_dir = _unique_sibling_path(path, "_pending")
        try:
            yield staging_dir
        finally:
            self.remove_own(staging_dir)

    @contextmanager
    def replacement(
        self, target_dir: str, publish_dir: str | None = None
    ) -> Iterator[str]:
        """Yield the path of a staging directory that replaces ``target_dir`` on success.

        ``publish_dir`` is the directory delivered to consumers (default ``target_dir``). Partial and superseded output
        is never left in it: both are stored in ``<publish_dir>.superseded``, which the owner must clean up.
        """
        fs, hadoop_path = self._locate(target_dir)
        target_dir = fs.makeQualified(hadoop_path).toString()
        publish_dir = fs.makeQualified(self._path(publish_dir or target_dir)).toString()
        staging_dir, backup_dir = (
            f"{publish_dir}.superseded/{hadoop_path.getName()}-{uuid.uuid4().hex}"
            for _ in range(2)
        )
        yield staging_dir
        if fs.exists(hadoop_path):
            self.rename(target_dir, backup_dir)
        fs.mkdirs(self._path(target_dir).getParent())
        self.rename(staging_dir, target_dir)

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Only use on directories that this application named and created."""
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self, directory: str) -> None:
        """Mark a directory that this application has just written for deletion on application exit."""
        fs, hadoop_path = self._locate(directory)
        fs.deleteOnExit(hadoop_path)
