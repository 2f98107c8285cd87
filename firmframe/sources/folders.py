"""Atomic commits of output folders, so that an interrupted job never publishes partial output.

Output is written to a hidden staging folder and then renamed, which requires a file system with
atomic renames. Nothing is ever deleted: replaced output is archived next to the new version.
Concurrent writes to the same destination are not supported.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

Writer = Callable[[str], None]


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding hidden ones that Spark ignores."""
        if not self._files.isDirectory(self._hadoop_path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of this UTF-8 file, including their trailing newlines."""
        with closing(self._files.open(self._hadoop_path)) as stream:
            remainder = b""
            while chunk := bytes(stream.readNBytes(4096)):
                *complete_lines, remainder = (remainder + chunk).split(b"\n")
                yield from (line.decode() + "\n" for line in complete_lines)
            yield remainder.decode()

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def rename_to(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def create(self, write_fn: Writer) -> bool:
        """Create this folder atomically. Return False if it already exists."""
        if self.exists():
            return False
        staging_path = posixpath.join(
            posixpath.dirname(self.path), f"_staging-{uuid.uuid4().hex}"
        )
        write_fn(staging_path)
        Location(self.spark, staging_path).rename_to(self)
        return True

    def replace(self, write_fn: Writer) -> None:
        """Replace the content. ``write_fn`` may read the old version, which is archived in ``PATH.versions``."""
        self.finish_replacement()
        self._version("next").create(write_fn)
        self.finish_replacement()

    def finish_replacement(self) -> None:
        """Commit a fully written pending replacement, such as one left by an interrupted job."""
        pending = self._version("next")
        if pending.exists():
            if self.exists():
                self.rename_to(
                    self._version(f"until-{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
                )
            pending.rename_to(self)

    def current(self) -> "Location":
        """Return the location of the latest complete version, even during a replacement."""
        pending = self._version("next")
        return pending if pending.exists() else self

    def _version(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}.versions/{name}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the Parquet table at ``path`` with ``df`` and return the new table."""
    Location(df.sparkSession, path).replace(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)
