"""Parse location and URL from event lines, and deduplicate to one valid event per article."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.functions.places import coordinate
from dateline.functions.reuse import once
from dateline.functions.stamps import stamp_from_file_name
from dateline.functions.text import null_if_empty
from dateline.operators.ranking import first_per_key

# Zero-based positions of the five fields read from the 61 in an event line.
EVENT_FIELD_POSITIONS = {
    "country_name": 52,
    "country_code": 53,
    "latitude": 56,
    "longitude": 57,
    "source_url": 60,
}


def parse_lines(
    lines: DataFrame, positions: Mapping[str, int] = EVENT_FIELD_POSITIONS
) -> DataFrame:
    """Replace ``line`` with the five event fields and the timestamp from ``file_name``.

    Lines are split on every tab, with no quote handling. Empty or missing fields become null, as
    do coordinates that are not finite numbers.
    """
    cells = F.split("line", "\t", max(positions.values()) + 2)
    fields = {
        name: null_if_empty(F.get("cells", position))
        for name, position in positions.items()
    }
    for name in ("latitude", "longitude"):
        fields[name] = coordinate(F.get("cells", positions[name]))
    return (
        lines.withColumn("cells", once(cells))
        .withColumns(
            {"publish_date": stamp_from_file_name(F.col("file_name")), **fields}
        )
        .drop("line", "cells")
    )


def usable(events: DataFrame) -> DataFrame:
    """Filter out events with missing fields or equal latitude and longitude."""
    return events.filter(_is_complete() & ~_has_equal_coordinates())


def clean(events: DataFrame, batch: str = "file_name") -> DataFrame:
    """Keep the first ``usable`` event per URL in each batch.

    Duplicate lines share a URL, so they need no separate deduplication step.
    """
    return first_per_key(usable(events), [batch, "source_url"], ["row_idx"])


def count_drop_reasons(events: DataFrame, batch: str = "file_name") -> DataFrame:
    """For each batch, count the events that ``clean`` keeps and those it drops, by reason."""
    status = (
        F.when(~_is_complete(), "incomplete")
        .when(_has_equal_coordinates(), "equal_coordinates")
        .otherwise("usable")
    )
    counts = events.groupBy(batch, status.alias("verdict")).agg(
        F.count_distinct("row_idx").alias("n_events"),
        F.count_distinct("source_url").alias("n_urls"),
    )

    def sum_for_status(count_column: str, target_status: str) -> Column:
        return F.sum(
            F.when(F.col("verdict") == target_status, F.col(count_column)).otherwise(0)
        )

    return counts.groupBy(batch).agg(
        F.sum("n_events").alias("n_lines"),
        sum_for_status("n_events", "incomplete").alias("n_incomplete"),
        sum_for_status("n_events", "equal_coordinates").alias("n_equal_coordinates"),
        (
            sum_for_status("n_events", "usable") - sum_for_status("n_urls", "usable")
        ).alias("n_repeated_url"),
        sum_for_status("n_urls", "usable").alias("n_kept"),
    )


def _is_complete() -> Column:
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in EVENT_FIELD_POSITIONS)
    )


def _has_equal_coordinates() -> Column:
    """Return whether latitude equals longitude, which marks events the feed could not geocode."""
    return F.col("latitude") == F.col("longitude")
