"""Batch and streaming readers for zipped or uncompressed export files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.operators.archives import unpack
from dateline.operators.files import expand_and_rebalance
from dateline.sources.folders import FILES_PER_TRIGGER, Folder, file_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``export_lines`` rows. An unreadable archive yields one ``problem`` row."""
    return _extract_lines(spark.read.load(path, "binaryFile"))


def stream_landing_folder(
    spark: SparkSession, path: str, files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Stream files as ``export_lines`` rows. All lines of a file arrive in the same micro-batch."""
    Folder(spark, path).create()
    return _extract_lines(
        file_stream(spark, files_per_trigger).load(path, "binaryFile", _FILE_SCHEMA)
    )


def _extract_lines(raw_df: DataFrame) -> DataFrame:
    files_df = raw_df.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )
    is_zipped = F.lower("file_name").endswith(".zip")

    unzipped_df = unpack(
        files_df.filter(is_zipped).toDF("archive_url", "zip_bytes")
    ).select(
        F.coalesce("file_name", "archive_url").alias("file_name"),
        "row_idx",
        "line",
        "problem",
    )
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = F.posexplode(F.array_remove(F.split(text, r"\r?\n"), "")).alias(
        "row_idx", "line"
    )
    plain_text_df = expand_and_rebalance(
        files_df.filter(~is_zipped), "content", lambda df: df.select("file_name", lines)
    )
    return unzipped_df.unionByName(plain_text_df, allowMissingColumns=True)
