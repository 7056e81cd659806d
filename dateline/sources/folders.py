"""Versioned output directories on any Hadoop-compatible file system.

Jobs never overwrite or delete. They write to a hidden staging directory and commit it as the next
version with a single rename, so readers never see partial output and failed jobs corrupt nothing.
"""

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dateline.runtime import session_setting

VERSION = "version"
_VERSION_MARKERS_DIR = "_versions"

FILES_PER_TRIGGER = 1_000
"""Default maximum number of files per micro-batch. The rest are deferred to later batches."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed the version first. Nothing was changed, so it is safe to retry."""


class Folder:
    """A directory at a local path or URI, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._location.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def local_path(self) -> str | None:
        """The absolute path on the local POSIX file system, or None if there is none."""
        uri = self._files.makeQualified(self._location).toUri()
        return (
            uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def create(self, name: str = "") -> None:
        """Create this directory, or the subdirectory ``name``, if it does not exist."""
        # Hadoop may spawn a subprocess per local directory just to set its permissions.
        if self.local_path:
            os.makedirs(f"{self.local_path}/{name}", exist_ok=True)
        else:
            self._files.mkdirs(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the sizes in bytes of files matching a glob pattern, keyed by relative path."""
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
            for status in self._matching(pattern)
        }

    def row_group_sizes(self, small_file_bytes: int) -> Iterator[int]:
        """Lazily yield the size in bytes of each Parquet row group at or below this path.

        Files smaller than ``small_file_bytes`` count as one row group and are not opened.
        """
        listing = self._files.listFiles(self._location, True)
        while listing.hasNext():
            status = listing.next()
            if not status.getPath().getName().endswith(".parquet"):
                continue
            if status.getLen() < small_file_bytes:
                yield status.getLen()
                continue
            reader = getattr(
                self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
            )
            for row_group in reader.readFooter(self._settings, status).getBlocks():
                yield row_group.getCompressedSize()

    def read_json(self, name: str) -> dict:
        """Read a small JSON metadata file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON metadata file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none.

        Each commit creates a marker such as ``_versions/000/012/345``, so three small listings find
        the latest regardless of version count. Later versions are also probed, because a job may
        have failed between committing and creating its marker.
        """
        digits = []
        for _ in range(3):
            digits += self._last_name("/".join([_VERSION_MARKERS_DIR, *digits, "*"]))
        if len(digits) < 3:
            digits = [
                name.partition("=")[2] for name in self._last_name(f"{VERSION}=*")
            ]
        version = int("".join(digits) or 0)
        while self._files.exists(self._child(version_name(version + 1))):
            version += 1
        return version

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator["Folder"]:
        """Yield a staging directory and commit it on success as ``version`` (default: the next)."""
        target = version_name(version or self.latest_version() + 1)
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield Folder(self.spark, self / staging_name)
        renamed = not self._files.exists(self._child(target)) and self._files.rename(
            self._child(staging_name), self._child(target)
        )
        # If a concurrent writer commits first, the staging directory ends up hidden in the target.
        if not renamed or self._files.exists(self._child(f"{target}/{staging_name}")):
            raise ConcurrentWriteError(f"{self / target} was published by another job.")
        self.create(
            f"{_VERSION_MARKERS_DIR}/{target[-9:-6]}/{target[-6:-3]}/{target[-3:]}"
        )

    def _last_name(self, pattern: str) -> list[str]:
        statuses = self._matching(pattern)
        return [statuses[-1].getPath().getName()] if statuses else []

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def _matching(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []


def version_name(version: int) -> str:
    """Return a version's directory name, zero-padded so that names sort in numeric order."""
    return f"{VERSION}={version:09d}"


def publish_rows(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version under ``path`` and read it back."""
    folder = Folder(df.sparkSession, path)
    version = folder.latest_version() + 1
    with folder.publish(version) as staging_dir:
        df.write.parquet(staging_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(
        folder / version_name(version)
    )


def file_stream(spark: SparkSession, files_per_trigger: int | None) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    )


def parallel_listing_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of one per small directory."""
    cores = spark.sparkContext.defaultParallelism
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def small_file_read_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack up to 512 small files into each read task instead of the default 32."""
    return session_setting(spark, "spark.sql.files.openCostInBytes", "256k")


def parallel_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep small writes parallel across all cores, since opening files dominates their cost."""
    return session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
