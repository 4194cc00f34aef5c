"""File listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

GLOB_METACHAR_PATTERN = r"([\[\]{}*?\\])"


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(GLOB_METACHAR_PATTERN, r"\\\1", path)


def decode_file_uri(uri: Column) -> Column:
    """Decode a URI from Spark's file metadata into the unescaped format of :meth:`Folder.qualified`."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"\A(\w+):///", "$1:/"
    )


class Folder:
    """A directory on a Hadoop-compatible file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for files in this directory."""
        return self._files.makeQualified(self._locate("")).toString()

    def relative(self, path: Column) -> Column:
        """Convert a fully qualified path to a path relative to this directory."""
        return F.substr(path, F.lit(len(self.qualified().rstrip("/")) + 2))

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{literal_glob(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._locate(name))
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        self.write_text(f"{name}.pending", text)
        self.move_in(f"{self.path}/{name}.pending", name)

    def move_in(self, source: str, name: str) -> None:
        """Move a newly written file or directory to its final ``name``, which must not already exist."""
        self._files.mkdirs(self._locate(""))
        if self.has(name) or not self._files.rename(
            self._hadoop_path(source), self._locate(name)
        ):
            raise OSError(f"Could not move {source} to {self.path}/{name}.")

    def change_suffix(self, pattern: str, old_suffix: str, new_suffix: str) -> None:
        """Rename newly written files that match ``pattern`` plus ``old_suffix`` to end in ``new_suffix``."""
        for match in (
            self._files.globStatus(
                self._hadoop_path(f"{literal_glob(self.path)}/{pattern}{old_suffix}")
            )
            or ()
        ):
            source = match.getPath().toString()
            if not self._files.rename(
                match.getPath(),
                self._hadoop_path(source.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"Could not rename {source}.")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Create a uniquely named staging subdirectory and delete it when the context exits."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        try:
            yield Folder(self.spark, f"{self.path}/{name}")
        finally:
            self._files.delete(self._locate(name), True)
