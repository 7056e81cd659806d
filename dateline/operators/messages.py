"""Parse staged lines and encode and validate JSON messages. Only profiling is batch-only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.functions.places import coordinate, geo_point, url_host
from dateline.functions.records import cell_value, parse_json_object, string_schema
from dateline.functions.reuse import once
from dateline.functions.text import is_blank
from dateline.operators.ranking import last_per_key

# The fields of a staged line and of its message, in order. The first is the event's row index.
FIELDS = (
    "_c0",
    "country_name",
    "country_code",
    "latitude",
    "longitude",
    "source_url",
    "title",
    "description",
    "text",
    "publish_date",
)
MESSAGE_SCHEMA = string_schema(*FIELDS)

ARTICLE_TAG = "app.news"
"""The ``record_tag`` of lines that come from staged files rather than from logs."""


def is_article_line() -> Column:
    """Return a predicate matching staging folder records that come from staged files."""
    return F.col("record_tag") == ARTICLE_TAG


def split_staged_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its ten tab-separated fields. Empty or missing fields become null."""
    fields = {
        name: cell_value(F.get("cells", index)) for index, name in enumerate(FIELDS)
    }
    cells = F.split("line", "\t", len(FIELDS) + 1)
    return (
        lines.withColumn("cells", once(cells)).withColumns(fields).drop("line", "cells")
    )


def encode(df: DataFrame) -> DataFrame:
    """Serialize the ten fields, including nulls, into a UTF-8 JSON ``payload`` column."""
    message = F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "false"})
    return df.withColumn("payload", message.cast("binary"))


def parse(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into its ten fields and set ``well_formed`` if it is a JSON object."""
    body = parse_json_object(F.col("payload").cast("string"), MESSAGE_SCHEMA)
    fields = {name: F.col("body")[name] for name in FIELDS}
    return (
        messages.withColumn("body", once(body))
        .withColumns({**fields, "well_formed": F.col("body").isNotNull()})
        .drop("body")
    )


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return messages with all ten fields non-null, replacing ``payload`` with those fields."""
    complete = parse(messages).dropna(subset=FIELDS)
    return complete.drop("payload", "well_formed").withColumnRenamed("_c0", "row_idx")


def filter_rejected(messages: DataFrame) -> DataFrame:
    """Return the raw messages ``filter_accepted`` drops, with ``reason`` and ``missing_fields``."""
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in FIELDS)
    )
    reason = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("source_url") == "source_url", "header")
        .otherwise("incomplete")
    )
    return (
        parse(messages)
        .filter(missing_fields != "")
        .select(
            *messages.columns,
            reason.alias("reason"),
            F.when(F.col("well_formed"), missing_fields).alias("missing_fields"),
        )
    )


def with_location_and_host(articles: DataFrame) -> DataFrame:
    """Add ``location`` and ``host``. Invalid coordinates and URLs yield nulls; rows are kept."""
    longitude, latitude = (
        coordinate(F.col(name).cast("string")) for name in ("longitude", "latitude")
    )
    return articles.withColumns(
        {
            "location": geo_point(longitude, latitude),
            "host": url_host(F.col("source_url")),
        }
    )


def profile_staged_files(lines: DataFrame) -> DataFrame:
    """Count rows, non-null values and blank values for each staged file and field.

    Headers are excluded and re-read lines are deduplicated, keeping the latest read. Lines are
    reduced to one flag per field before the shuffle.
    """
    records = split_staged_lines(
        lines.filter(is_article_line() & (F.col("line_no") != 0))
    )
    blank_flags = records.select(
        "file_name",
        "line_no",
        "read_id",
        *(is_blank(F.col(name)).alias(name) for name in FIELDS),
    )
    field_stats = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_non_null"),
            F.count_if(name).alias("n_blank"),
        )
        for name in FIELDS
    )
    return (
        last_per_key(blank_flags, ["file_name", "line_no"], ["read_id"])
        .groupBy("file_name")
        .agg(F.array(*field_stats).alias("fields"))
        .select("file_name", F.inline("fields"))
    )
