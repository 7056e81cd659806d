"""Columns, key and validation rules for classified articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.functions.places import in_bounding_box
from dateline.functions.reuse import once
from dateline.functions.stamps import stamp_day, stamp_time
from dateline.functions.text import is_blank, join_text

ARTICLE_COLUMNS = (
    "title",
    "description",
    "publish_date",
    "category",
    "source_url",
    "country_name",
    "country_code",
    "location",
    "host",
)

ARTICLE_KEY = ("publish_date", "source_url")
"""URLs are unique only within a batch; the same URL at another timestamp is a separate article."""


def rejection_reason() -> Column:
    """Return why a store with date and point types would reject the article, or null if valid."""
    return F.when(stamp_day(F.col("publish_date")).isNull(), "invalid_stamp").when(
        ~in_bounding_box(F.col("location")), "invalid_location"
    )


def is_failed_scrape() -> Column:
    """Return whether the title and description are both blank."""
    return is_blank(F.col("title")) & is_blank(F.col("description"))


def with_text(articles: DataFrame) -> DataFrame:
    """Rebuild the ``text`` column, which is not stored, from the title and description."""
    return articles.withColumn("text", join_text("title", "description"))


def with_valid_publish_time(articles: DataFrame) -> DataFrame:
    """Filter to rows with a valid timestamp and add ``publish_day`` and ``publish_ts``."""
    publish_date = F.col("publish_date")
    with_day = articles.withColumn("publish_day", once(stamp_day(publish_date)))
    publish_ts = stamp_time(publish_date, F.col("publish_day"))
    return with_day.dropna(subset="publish_day").withColumn("publish_ts", publish_ts)
