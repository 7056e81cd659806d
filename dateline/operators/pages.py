"""Extract each event's title, description and text from fetched pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dateline.functions.markup import extract_page_description, extract_page_title
from dateline.functions.places import url_host
from dateline.functions.text import (
    PLACEHOLDER,
    collapse_white_space,
    join_text,
    strip_special,
)
from dateline.operators.joins import broadcast_if_small, skew_aware_left_join
from dateline.operators.ranking import last_per_key
from dateline.runtime import materialize

OK = "ok"
FAILED = "failed"
NO_METADATA = "no_metadata"
ERROR_TITLE = "error_title"
NOT_FETCHED = "not_fetched"

# Error page titles, matched exactly. Substring matching would reject real headlines.
ERROR_TITLES = ("ERROR", "403")

TEXT_COLUMNS = ("title", "description", "text")
_FETCH_OUTCOMES = (OK, FAILED, NO_METADATA, ERROR_TITLE)
_FETCH_ORDER = ("fetched_at", "fetch_id")


def extract_metadata(fetches: DataFrame) -> DataFrame:
    """Add the raw ``title`` and ``description`` from the head of each ``html`` document."""
    html = F.col("html")
    return fetches.withColumns(
        {
            "title": extract_page_title(html),
            "description": extract_page_description(html),
        }
    )


def page_texts(
    fetches: DataFrame, error_titles: Sequence[str] = ERROR_TITLES
) -> DataFrame:
    """Return the ``outcome`` and cleaned text columns from the latest fetch of each URL.

    Metadata is extracted before deduplication to avoid shuffling page bodies.
    The text columns hold placeholders unless the outcome is ``ok``.
    """
    outcome = (
        F.when(F.col("html").isNull(), FAILED)
        .when(F.col("title").isNull() | F.col("description").isNull(), NO_METADATA)
        .when(F.col("title").isin(*error_titles), ERROR_TITLE)
        .otherwise(OK)
    )
    fetch_results = extract_metadata(fetches).select(
        "source_url", *_FETCH_ORDER, outcome.alias("outcome"), "title", "description"
    )
    cleaned_cols = {
        name: _scraped_or_placeholder(strip_special(collapse_white_space(F.col(name))))
        for name in ("title", "description")
    }
    return (
        last_per_key(fetch_results, ["source_url"], _FETCH_ORDER)
        .drop(*_FETCH_ORDER)
        .withColumns(cleaned_cols)
        .withColumn("text", _scraped_or_placeholder(join_text("title", "description")))
    )


def enrich(events: DataFrame, texts: DataFrame) -> DataFrame:
    """Left-join cleaned events to ``page_texts``, filling unmatched rows with placeholders."""
    defaults = {"outcome": NOT_FETCHED, **dict.fromkeys(TEXT_COLUMNS, PLACEHOLDER)}
    joined = skew_aware_left_join(events, texts, "source_url").fillna(defaults)
    return joined.select(*events.columns, "outcome", *TEXT_COLUMNS)


def filter_scraped(enriched: DataFrame) -> DataFrame:
    """Drop failed scrapes and pages whose title or description is empty after cleaning."""
    has_text = (F.col("title") != "") & (F.col("description") != "")
    return enriched.filter((F.col("outcome") == OK) & has_text)


def get_latest_responses(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest fetch's ``html`` for each distinct ``source_url``, or null if missing.

    The latest fetches are selected without reading their bodies, which are then looked up by ID.
    """
    attempts = fetches.select("source_url", *_FETCH_ORDER)
    latest_fetches = last_per_key(attempts, ["source_url"], _FETCH_ORDER).drop(
        "fetched_at"
    )
    url_fetches = materialize(urls.join(latest_fetches, "source_url", "left"))
    fetch_ids = broadcast_if_small(url_fetches.select("fetch_id").dropna())
    matched = fetches.join(fetch_ids, "fetch_id", "left_semi").select(
        "source_url", "html"
    )
    unmatched = url_fetches.filter(F.col("fetch_id").isNull()).select("source_url")
    responses = matched.unionByName(unmatched, allowMissingColumns=True)
    return responses.withColumn("fetched", F.col("html").isNotNull())


def outcomes_by_host(texts: DataFrame) -> DataFrame:
    """Count each host's URLs by their ``page_texts`` outcome."""
    by_host = texts.groupBy(url_host(F.col("source_url")).alias("host"))
    return _count_outcomes(by_host, "n_urls", _FETCH_OUTCOMES)


def outcomes_by_batch(enriched: DataFrame) -> DataFrame:
    """Count each landed file's enriched events by scrape outcome."""
    by_batch = enriched.groupBy("file_name")
    return _count_outcomes(by_batch, "n_events", (*_FETCH_OUTCOMES, NOT_FETCHED))


def _count_outcomes(
    grouped: GroupedData, total_col: str, outcomes: Sequence[str]
) -> DataFrame:
    count_exprs = (
        F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in outcomes
    )
    counts = grouped.agg(F.count("*").alias(total_col), *count_exprs)
    return counts.withColumn("ok_share", F.col("n_ok") / F.col(total_col))


def _scraped_or_placeholder(value: Column) -> Column:
    return F.when(F.col("outcome") == OK, value).otherwise(PLACEHOLDER)
