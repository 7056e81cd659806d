"""Readers for training corpora. Paths ending in ``.parquet`` are tables; others are raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.functions.records import string_schema
from dateline.operators.corpus import (
    WAR_SCHEMA,
    parse_labelled_records,
    find_malformed_lines,
    with_content_id,
)
from dateline.runtime import new_work_folder
from dateline.sources.quarantine import quarantine_rows
from dateline.sources.tables import SCHEMAS, collect_stop_words, english_stop_words

_CSV_OPTIONS = {"multiLine": True, "escape": '"'}


def read_labelled_corpus(
    spark: SparkSession, path: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read the labelled corpus from Parquet or JSON Lines.

    Malformed lines are written to ``quarantine_dir``, which defaults to a new scratch directory.
    """
    if _is_table(path):
        return spark.read.schema(SCHEMAS["labelled_news"]).parquet(path)
    raw_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name", "value AS line"
    )
    quarantine_dir = quarantine_dir or new_work_folder(spark)
    quarantine_rows(
        find_malformed_lines(raw_df), quarantine_dir, "malformed corpus lines"
    )
    return with_content_id(parse_labelled_records(raw_df.select("line")))


def read_war_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the single-topic war corpus from Parquet or from CSV files with identical headers."""
    if _is_table(path):
        return spark.read.schema(SCHEMAS["war_news"]).parquet(path)
    # Use the header as the schema so that a file with different columns fails validation.
    header = spark.read.csv(path, **_CSV_OPTIONS).first() or WAR_SCHEMA.names
    schema = string_schema(*(name or "" for name in header))
    raw_df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, **_CSV_OPTIONS
    )
    return with_content_id(raw_df.select(*WAR_SCHEMA.names).to(WAR_SCHEMA))


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of small incoming files for either corpus as ``corpus_files`` rows."""
    if _is_table(path):
        return spark.read.schema(SCHEMAS["corpus_files"]).parquet(path)
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.col("_metadata.file_name"), F.col("value").alias("file_text")
    )


def read_stop_words(spark: SparkSession, path: str | None = None) -> tuple[str, ...]:
    """Read stop words from Parquet or text (one per line), defaulting to Spark's English list."""
    if path is None:
        return english_stop_words()
    return collect_stop_words(
        spark.read.load(path, "parquet" if _is_table(path) else "text")
    )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
