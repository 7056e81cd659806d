"""The staging folder: tab-separated batches for the forwarder, and a report on each batch.

A run's files and report are committed atomically, so the reports always reflect what is staged:

    staging/version=000000003/batches/batch=20240101001500-<hash>/part-*.csv
    staging/version=000000003/report/part-*.parquet

Empty marker folders such as ``staging/_days/20240101/3`` index the report versions by batch day,
so a batch lookup does not scan the full history.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dateline.functions.records import string_schema
from dateline.functions.text import strip_non_alphanumeric, null_if_empty
from dateline.operators.joins import broadcast_if_small
from dateline.operators.messages import ARTICLE_TAG, FIELDS, MESSAGE_SCHEMA
from dateline.operators.pages import OK, TEXT_COLUMNS
from dateline.runtime import cached
from dateline.sources.folders import (
    FILES_PER_TRIGGER,
    VERSION,
    Folder,
    file_stream,
    parallel_listing_conf,
    version_name,
    parallel_write_conf,
)
from dateline.sources.local_files import write_text_files

STAGED = "staged"
ALREADY_STAGED = "already_staged"
LOG_TAG = "app.log"

# Batches are split into parts at multiples of this row index, so large ones are written in parallel.
ROWS_PER_PART = 20_000

_DAYS_DIR = "_days"

_REPORT_SCHEMA = (
    "batch_id string, origin string, status string, problem string, publish_date string, "
    "n_rows bigint, n_scraped bigint, n_non_null map<string, bigint>"
)

# Quotes are escaped by doubling, as in CSV. Spark's defaults would trim spaces and drop NULs.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The CSV reader allocates new buffers for every file, and the defaults are larger than most batches.
_SMALL_BUFFER_OPTIONS = {"maxColumns": 64, "inputBufferSize": 16_384}

_WHOLE_FILE_OPTIONS = {
    "wholetext": True,
    "pathGlobFilter": "*.{csv,log}",
    "recursiveFileLookup": True,
}


class StagedFiles(NamedTuple):
    """A file stream and a function splitting a micro-batch into lines, given a first ``read_id``."""

    stream: DataFrame
    lines: Callable[[DataFrame, int], DataFrame]


class StagingFolder:
    """Staged batches keyed by ``batch_id``, which is the archive URL or the landed file's name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def next_version(self) -> int:
        """Return the version a new run will publish, unless a concurrent run commits first."""
        return self.folder.latest_version() + 1

    def publish(
        self,
        articles: DataFrame,
        outcomes: DataFrame,
        days: Collection[str],
        version: int,
    ) -> DataFrame:
        """Stage enriched events as the latest version of their batches and return the run's report.

        ``outcomes`` has one row per requested batch, with its ``batch_id``, ``origin``,
        ``status``, ``problem`` and ``publish_date``. The report adds the counts.
        ``days`` are the days of these batches, as returned by ``count_batches_by_day``.
        """
        with self.folder.publish(version) as draft, cached(articles):
            self._write_batches(articles, draft / "batches")
            report = outcomes.join(
                _count_by_batch(articles), "batch_id", "left"
            ).fillna(0)
            report.to(StructType.fromDDL(_REPORT_SCHEMA)).write.parquet(
                draft / "report"
            )
            for day in days:
                self.folder.create(f"{_DAYS_DIR}/{day}/{version}")
        return self.reports([version])

    def reports(self, versions: Collection[int] | None = None) -> DataFrame:
        """Read the reports of the given versions (default: all), adding a ``version`` column."""
        paths = self._parts_of(versions, "report")
        if not paths:
            return self.spark.createDataFrame(
                [], f"{_REPORT_SCHEMA}, {VERSION} int"
            ).limit(0)
        with parallel_listing_conf(self.spark):
            rows = self.spark.read.schema(_REPORT_SCHEMA).parquet(*paths)
        return rows.withColumn(VERSION, _extract_path_value(VERSION).cast("int"))

    def versions_on(self, days: Collection[str], min_version: int = 1) -> list[int]:
        """Return the versions from ``min_version`` onward that may report a batch on these days."""
        if not (published := range(min_version, self.next_version())):
            return []
        markers = (
            name for day in days for name in self.folder.names(f"{_DAYS_DIR}/{day}/*")
        )
        return sorted(
            version for version in set(map(int, markers)) if version in published
        )

    def report_path(self, version: int) -> str:
        """Return the path of a run's full report."""
        return self.folder / f"{version_name(version)}/report"

    def batches(self, versions: Collection[int] | None = None) -> DataFrame:
        """Return the latest staged record for each batch, with all ``origins`` that requested it."""
        staged_version = F.when(F.col("status") == STAGED, F.col(VERSION))
        details = F.struct(VERSION, "publish_date", "n_rows", "n_scraped", "n_non_null")
        return (
            self.reports(versions)
            .groupBy("batch_id")
            .agg(
                F.max_by(details, staged_version).alias("last"),
                F.collect_set("origin").alias("origins"),
            )
            .filter(F.col("last").isNotNull())
            .select("batch_id", "last.*", "origins")
        )

    def articles(self, version: int | None = None) -> DataFrame:
        """Read the typed rows of one run, or of all runs excluding superseded batches."""
        versions = None if version is None else [version]
        current = self.batches(versions).select(
            "batch_id", VERSION, _batch_name().alias("batch")
        )
        rows = self._read_batch_files(versions).join(current, [VERSION, "batch"])
        return rows.fillna("", subset=[*TEXT_COLUMNS, "publish_date"]).select(
            "batch_id",
            F.col("_c0").cast("long").alias("row_idx"),
            "country_name",
            "country_code",
            F.col("latitude").cast("double"),
            F.col("longitude").cast("double"),
            "source_url",
            *TEXT_COLUMNS,
            "publish_date",
        )

    def follow(self, files_per_trigger: int | None = FILES_PER_TRIGGER) -> StagedFiles:
        """Stream the folder's ``.csv`` and ``.log`` files recursively, for the forwarder."""
        self.folder.create()
        files = file_stream(self.spark, files_per_trigger).text(
            self.folder.path, **_WHOLE_FILE_OPTIONS
        )
        return StagedFiles(_with_file_metadata(files), self._lines)

    def lines(self) -> DataFrame:
        """Read the current ``.csv`` and ``.log`` files into the ``staged_lines`` schema."""
        self.folder.create()
        return self._lines(
            _with_file_metadata(
                self.spark.read.text(self.folder.path, **_WHOLE_FILE_OPTIONS)
            ),
            0,
        )

    def _lines(self, files: DataFrame, first_id: int) -> DataFrame:
        """Split files into lines, skipping batches superseded by a later run.

        IDs increase with version, modification time and line number. Each file reserves one ID per
        byte, so ID ranges can be assigned from a single row per file.
        """
        listing = files.drop("value")
        file_window = Window.orderBy(VERSION, "file_modification_time", "file_path")
        file_start_id = (
            first_id + F.sum("file_size").over(file_window) - F.col("file_size")
        )
        start_ids = self._current(listing).select(
            "file_path", file_start_id.alias("first_id")
        )

        lines = F.split(F.regexp_replace("value", r"\r?\n?\z", ""), r"\r?\n")
        tag = F.when(F.col("file_name").endswith(".csv"), ARTICLE_TAG).otherwise(
            LOG_TAG
        )
        return (
            files.join(broadcast_if_small(start_ids), "file_path")
            .select(
                "first_id", "file_name", F.posexplode(lines).alias("line_no", "line")
            )
            .select(
                (F.col("first_id") + F.col("line_no")).alias("read_id"),
                "file_name",
                F.col("line_no").cast("long"),
                tag.alias("record_tag"),
                "line",
            )
        )

    def _current(self, listing: DataFrame) -> DataFrame:
        """Filter out the files of superseded batches.

        Only runs after the oldest listed version can supersede them, and usually there are none.
        """
        (min_version,) = listing.agg(F.min(VERSION)).first()
        later_versions = (
            range(min_version + 1, self.next_version()) if min_version else ()
        )
        if not later_versions:
            return listing
        later_batches = self.batches(later_versions).select(
            F.md5("batch_id").alias("later_hash"), F.col(VERSION).alias("later_version")
        )
        same_batch = F.col("batch_hash") == F.col("later_hash")
        is_superseded = same_batch & (F.col(VERSION) < F.col("later_version"))
        return listing.join(later_batches, is_superseded, "left_anti")

    def _write_batches(self, articles: DataFrame, path: str) -> None:
        target = Folder(self.spark, path)
        rows = articles.withColumn("batch", _batch_name())
        part_index = F.floor(F.col("row_idx") / ROWS_PER_PART)
        # The scorer identifies a forwarded header row by its empty first field.
        columns = F.col("row_idx").alias(""), *FIELDS[1:]
        with parallel_write_conf(rows.sparkSession):
            if target.local_path:
                target.create()
                lines = rows.select(
                    F.format_string(
                        "batch=%s/part-%05d.csv", "batch", part_index
                    ).alias("file"),
                    F.col("row_idx").alias("line_no"),
                    F.to_csv(F.struct(*columns), _TSV_OPTIONS).alias("line"),
                )
                write_text_files(lines, target.local_path, "\t".join(["", *FIELDS[1:]]))
            else:
                sorted_rows = rows.repartition(
                    "batch", part_index
                ).sortWithinPartitions("batch", "row_idx")
                sorted_rows.select(*columns, "batch").write.partitionBy("batch").csv(
                    path, **_TSV_OPTIONS
                )

    def _read_batch_files(self, versions: Collection[int] | None) -> DataFrame:
        paths = self._parts_of(versions, "batches")
        if not paths:
            empty_df = self.spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
            return empty_df.withColumns({VERSION: F.lit(0), "batch": F.lit("")})
        file_schema = string_schema("", *FIELDS[1:])
        reader = self.spark.read.schema(file_schema).options(
            **_TSV_OPTIONS, **_SMALL_BUFFER_OPTIONS
        )
        with parallel_listing_conf(self.spark):
            rows = reader.csv(paths, multiLine=True, recursiveFileLookup=True)
        partition_columns = {
            VERSION: _extract_path_value(VERSION).cast("int"),
            "batch": _extract_path_value("batch"),
        }
        return rows.withColumns(partition_columns).toDF(*FIELDS, *partition_columns)

    def _parts_of(self, versions: Collection[int] | None, subfolder: str) -> list[str]:
        if versions is None:
            return (
                [self.folder / f"{VERSION}=*/{subfolder}"]
                if self.folder.latest_version()
                else []
            )
        return [
            self.folder / f"{version_name(version)}/{subfolder}" for version in versions
        ]


def batch_day() -> Column:
    """Return the date prefix of the file name in ``batch_id``, or else one of 256 hash buckets."""
    date_prefix = F.regexp_extract("batch_id", r"(?:\A|/)([0-9]{8})[^/]*\z", 1)
    return F.when(date_prefix != "", date_prefix).otherwise(
        F.md5(F.concat_ws("", "batch_id")).substr(1, 2)
    )


def count_batches_by_day(batches: DataFrame) -> dict[str, int]:
    """Return the number of batches per ``batch_day``."""
    return dict(batches.groupBy(batch_day()).count().collect())


def _with_file_metadata(files: DataFrame) -> DataFrame:
    """Add metadata columns to whole-file rows. Part file names are prefixed with their batch."""
    batch_path_pattern = (
        rf"/{VERSION}=([0-9]+)/batches/batch=([^/]*-([0-9a-f]{{32}}))/[^/]+\z"
    )
    version, batch, batch_hash = (
        null_if_empty(
            F.regexp_extract("_metadata.file_path", batch_path_pattern, group)
        )
        for group in (1, 2, 3)
    )
    return files.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
        F.concat_ws("/", batch, "_metadata.file_name").alias("file_name"),
        version.cast("int").alias(VERSION),
        batch_hash.alias("batch_hash"),
    )


def _batch_name() -> Column:
    """Build a path-safe folder name. The hash distinguishes batches with the same timestamp."""
    timestamp = strip_non_alphanumeric(F.col("publish_date")).substr(1, 14)
    return F.concat_ws("-", timestamp, F.md5("batch_id"))


def _extract_path_value(name: str) -> Column:
    path_suffix = F.substring_index("_metadata.file_path", f"/{name}=", -1)
    return F.substring_index(path_suffix, "/", 1)


def _count_by_batch(articles: DataFrame) -> DataFrame:
    fields = ("row_idx", *FIELDS[1:])
    n_non_null = F.map_from_arrays(F.lit(list(FIELDS)), F.array(*map(F.count, fields)))
    return articles.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("outcome") == OK).alias("n_scraped"),
        n_non_null.alias("n_non_null"),
    )
