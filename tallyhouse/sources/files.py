"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths can point to any storage that Spark can access.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local, HDFS or object-store file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._is_local = self._files.getUri().getScheme() == "file"
        # Bypass local checksums: a file and its .crc sidecar cannot be replaced atomically.
        self._small_files = (
            self._files.getRawFileSystem() if self._is_local else self._files
        )
        self._made: set[str] = set()

    def __truediv__(self, rel_path: str) -> str:
        return posixpath.join(self.path, rel_path)

    def _at(self, rel_path: str):
        return self._new_path(self / rel_path)

    def uri(self, rel_path: str) -> str:
        """Return the fully qualified URI for a relative path."""
        return self._files.makeQualified(self._at(rel_path)).toString()

    def contains(self, rel_path: str) -> bool:
        return self._files.exists(self._at(rel_path))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(
            self._new_path(posixpath.join(escaped_root, pattern))
        )
        if not statuses:
            return []
        # Fetching one joined string from the JVM is much faster than a Py4J call per path.
        paths = self._hadoop.FileUtil.stat2Paths(statuses)
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(line.split("/")[-depth:]) for line in listing.split("\n")
        )

    def names_in(self, rel_path: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        return [posixpath.basename(path) for path in self.matches(f"{rel_path}/*")]

    def read_text(self, rel_path: str) -> str:
        stream = self._small_files.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, rel_path: str, content: bytes) -> None:
        stream = self._small_files.create(self._at(rel_path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Write a small file atomically so that readers never see partial content."""
        tmp_path = f"{rel_path}.{uuid.uuid4().hex}"
        self.write_bytes(tmp_path, text.encode())
        if self._is_local and self._small_files.rename(
            self._at(tmp_path), self._at(rel_path)
        ):
            return
        rename_enum = self._hadoop.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._at(tmp_path), self._at(rel_path), options)

    def move(self, source: str, target: str) -> None:
        """Move a subdirectory to ``target``, which must not already exist."""
        destination = self._at(target)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._at(source), destination
        ):
            raise OSError(f"could not move {self / source} to {self / target}")

    def make(self, rel_path: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._at(rel_path))

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a subdirectory created by ``new_subfolder``; other names raise ``KeyError``."""
        self._made.remove(name)
        self._files.delete(self._at(name), True)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the Spark application exits."""
        name = self.new_subfolder(prefix)
        self._files.deleteOnExit(self._at(name))
        return name

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a hidden subdirectory and delete it when the context exits, even on error."""
        name = self.new_subfolder("_staging")
        try:
            yield name
        finally:
            self.discard(name)

    @contextmanager
    def staging_subfolder(self) -> Iterator[str]:
        """Yield a hidden subdirectory and delete it only if the context exits successfully.

        It is kept after an error because a restart may need its contents.
        """
        name = self.new_subfolder("_staging")
        yield name
        self.discard(name)
