"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway, and an append replayed after a
stream restart duplicates them. Each commit therefore writes only its new rows, as the next version
of the folder, with a new manifest of current files for each affected month. A small metadata file
records which version holds each month's manifest:

    articles/version=000000007/publish_day=2024-01-31/part-*.parquet
    articles/version=000000007/_files-2024-01.json
    articles/version=000000007/_table.json
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dateline.operators.joins import filter_by_values, anti_join_history
from dateline.runtime import cached
from dateline.sources.folders import (
    VERSION,
    Folder,
    parallel_listing_conf,
    version_name,
    parallel_write_conf,
)

_NOTE = "_table.json"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"

# Compact a day partition once it has small files from this many commits, to keep lookups fast.
CHANGES_PER_MERGE = 16
_SMALL_FILE_BYTES = 4 << 20

Files = dict[str, int]
"""Maps file paths, relative to the table's folder, to file sizes."""


class MicroBatch(NamedTuple):
    """Identifier for a stream's micro-batch that is stable across restarts."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class _CommitMetadata:
    schema: str
    version: int = 0
    months: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def has_applied(self, batch: MicroBatch | None) -> bool:
        return batch is not None and batch.number <= self.last_batches.get(
            batch.stream_id, -1
        )


class VersionedTable:
    """A typed table, optionally partitioned by ``day_column``. Supports one writer at a time.

    A write reads only the partitions of its rows, and rewrites only the files in which it replaces
    a row. A key must therefore determine the day, and should start with its coarsest column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.day_column = day_column

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        metadata = self._note()
        if metadata.version == 0:
            self._commit(metadata, rows=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a table version (default: latest). Filters on the day column prune partitions."""
        return self._scan(self._files(self._note(version))).drop("file")

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows, unless ``batch`` has already been committed."""
        metadata = self._note()
        if not metadata.has_applied(batch):
            self._change(metadata, rows, batch=batch)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform`` applied to its rows. Fails on a concurrent write."""
        metadata = self._note()
        files = self._files(metadata)
        self._change(metadata, transform(self._scan(files)), replacing=files)

    def missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. ``rows`` should be cached."""
        files = self._files_on_days_of(rows, self._note())
        return anti_join_history(rows, self._scan(files), key) if files else rows

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        choose: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert rows, replacing all existing rows that have a matching key.

        If their partitions contain data, ``choose(rows, existing)`` can filter or modify them first.
        """
        metadata = self._note()
        if not metadata.months:
            self._change(metadata, rows)
            return
        with cached(rows):
            if not (files := self._files_on_days_of(rows, metadata)):
                self._change(metadata, rows)
                return
            existing = filter_by_values(self._scan(files), rows, key[0])
            with cached(
                choose(rows, existing.drop("file")) if choose else rows
            ) as updates:
                matched = existing.join(updates, list(key), "left_semi").select("file")
                stale_files = [row.file for row in matched.distinct().collect()]
                unchanged = self._scan(stale_files).join(
                    updates, list(key), "left_anti"
                )
                merged = self._typed(unchanged).union(self._typed(updates))
                self._change(metadata, merged, replacing=stale_files)

    def accumulate(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: MicroBatch,
    ) -> None:
        """Overwrite the partitions of ``rows`` with ``combine`` applied to their old and new rows.

        Does nothing if ``batch`` has already been committed.
        """
        metadata = self._note()
        if metadata.has_applied(batch):
            return
        if not metadata.months:
            self._change(metadata, rows, batch=batch)
            return
        with cached(rows):
            affected_files = self._files_on_days_of(rows, metadata)
            all_rows = self._typed(self._scan(affected_files)).union(self._typed(rows))
            self._change(
                metadata, combine(all_rows), replacing=affected_files, batch=batch
            )

    def compact(self) -> None:
        """Compact each day partition whose files come from more than one commit."""
        metadata = self._note()
        files = self._files(metadata)
        commits_per_day = Counter(
            {_subfolder(path): _partition_day(path) for path in files}.values()
        )
        if files_to_compact := [
            path for path in files if commits_per_day[_partition_day(path)] > 1
        ]:
            self._commit(
                metadata, self._scan(files_to_compact), replacing=files_to_compact
            )

    def current_files(self) -> list[str]:
        """Return the latest version's data files. All others are used only by older versions."""
        return [self.folder / path for path in sorted(self._files(self._note()))]

    def current_folders(self) -> list[str]:
        """Return the subfolders that contain the ``current_files``."""
        return sorted(set(map(_subfolder, self.current_files())))

    def _note(self, version: int | None = None) -> _CommitMetadata:
        schema = self.schema.simpleString()
        version = version or self.folder.latest_version()
        if version == 0:
            return _CommitMetadata(schema)
        metadata = _CommitMetadata(
            **self.folder.read_json(f"{version_name(version)}/{_NOTE}")
        )
        if metadata.schema != schema:
            raise ValueError(
                f"{self.folder.path} holds {metadata.schema}, not {schema}."
            )
        return metadata

    def _files(
        self, metadata: _CommitMetadata, months: Collection[str] | None = None
    ) -> Files:
        files = {}
        for month, version in metadata.months.items():
            if months is None or month in months:
                files |= self.folder.read_json(
                    f"{version_name(version)}/{_manifest_file_name(month)}"
                )
        return files

    def _files_on_days_of(self, rows: DataFrame, metadata: _CommitMetadata) -> Files:
        if not (self.day_column and metadata.months):
            return self._files(metadata)
        day_rows = (
            rows.select(F.col(self.day_column).cast("string")).distinct().collect()
        )
        days = {day or _NO_DAY for (day,) in day_rows}
        files = self._files(metadata, set(map(_partition_month, days)))
        return {
            path: size for path, size in files.items() if _partition_day(path) in days
        }

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _scan(self, files: Collection[str]) -> DataFrame:
        """Read the given files, adding a ``file`` column with each row's relative file path."""
        if not files:
            empty_df = self.spark.createDataFrame([], self.schema).limit(0)
            return empty_df.withColumn("file", F.lit(""))
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        with parallel_listing_conf(self.spark):
            rows = reader.parquet(*(self.folder / path for path in files))
        partition_pattern = "/[^/]+" if self.day_column else ""
        file = F.regexp_extract(
            "_metadata.file_path", rf"({VERSION}=\d+{partition_pattern}/[^/]+)$", 1
        )
        return rows.select(*self.schema.names, file.alias("file"))

    def _change(self, base: _CommitMetadata, rows: DataFrame, **commit_kwargs) -> None:
        """Commit, then compact the older small files of any day partition that has too many."""
        with parallel_write_conf(rows.sparkSession):
            metadata, active_files = self._commit(base, rows, **commit_kwargs)
        version_dir = version_name(metadata.version)
        small_files = [
            path
            for path, size in active_files.items()
            if size < _SMALL_FILE_BYTES and path < version_dir
        ]
        commits_per_day = Counter(
            {_subfolder(path): _partition_day(path) for path in small_files}.values()
        )
        if files_to_compact := [
            path
            for path in small_files
            if commits_per_day[_partition_day(path)] >= CHANGES_PER_MERGE
        ]:
            self._commit(
                metadata, self._scan(files_to_compact), replacing=files_to_compact
            )

    def _commit(
        self,
        base: _CommitMetadata,
        rows: DataFrame | None,
        replacing: Collection[str] = (),
        batch: MicroBatch | None = None,
    ) -> tuple[_CommitMetadata, Files]:
        """Publish the next version. Return its metadata and the affected months' current files."""
        version = base.version + 1
        removed_files = set(replacing)
        with self.folder.publish(version) as draft:
            added_files = (
                {} if rows is None else self._write(self._typed(rows), draft, version)
            )
            manifests = {
                _partition_month(_partition_day(path)): {}
                for path in [*added_files, *removed_files]
            }
            base_files = self._files(base, manifests)
            active_files = {
                path: size
                for path, size in base_files.items()
                if path not in removed_files
            } | added_files
            for path, size in active_files.items():
                manifests[_partition_month(_partition_day(path))][path] = size
            for month, files in manifests.items():
                draft.write_json(_manifest_file_name(month), files)
            last_batches = {**base.last_batches, **dict([batch] if batch else [])}
            months = base.months | dict.fromkeys(manifests, version)
            metadata = _CommitMetadata(base.schema, version, months, last_batches)
            draft.write_json(_NOTE, asdict(metadata))
        return metadata, active_files

    def _write(self, rows: DataFrame, draft: Folder, version: int) -> Files:
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        partition_columns = [self.day_column] if self.day_column else []
        rows.hint("rebalance", *partition_columns).write.parquet(
            draft.path, partitionBy=partition_columns
        )
        sizes = draft.sizes("*=*/*.parquet" if partition_columns else "*.parquet")
        return {f"{version_name(version)}/{path}": size for path, size in sizes.items()}


def _subfolder(path: str) -> str:
    return path.rpartition("/")[0]


def _partition_day(path: str) -> str:
    _, *day_folder, _ = path.split("/")
    return day_folder[0].partition("=")[2] if day_folder else _NO_DAY


def _partition_month(day: str) -> str:
    return day.rpartition("-")[0] or "undated"


def _manifest_file_name(month: str) -> str:
    return f"_files-{month}.json"
