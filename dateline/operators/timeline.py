"""Compute intervals between consecutive timestamps without a single-partition sort of all rows.

Batch timestamps have second precision, so each day has at most 86,400 and is sorted independently.
Intervals across day boundaries then need only one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def distinct_times(time_col: Column | str) -> Column:
    """Aggregate one day's rows into a sorted array of distinct timestamps."""
    return F.sort_array(F.collect_set(time_col))


def intervals_within_day(times: Column) -> Column:
    """Pair consecutive timestamps from ``distinct_times`` into an array of ``(earlier, later)``."""
    n_intervals = F.size(times) - 1
    return F.arrays_zip(
        F.slice(times, 1, n_intervals).alias("earlier"),
        F.slice(times, 2, n_intervals).alias("later"),
    )


def interval_from_previous_day(times: Column, key_cols: Sequence[str] = ()) -> Column:
    """Pair the last timestamp of the key's previous day with the first of the current day.

    Returns an ``(earlier, later)`` struct, where ``earlier`` is null on the key's first day.
    """
    first_ts = F.element_at(times, 1)
    last_ts = F.element_at(times, -1)
    previous_ts = F.lag(last_ts).over(Window.partitionBy(*key_cols).orderBy(first_ts))
    return F.struct(previous_ts.alias("earlier"), first_ts.alias("later"))
