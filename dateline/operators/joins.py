"""Joins for large and skewed inputs. All broadcasts are size-checked or bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 << 20
_HASH_TABLE_BYTES_PER_ROW = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. It should be materialized or cached."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    size_bytes = df.agg(
        F.sum(F.octet_length(row_text) + _HASH_TABLE_BYTES_PER_ROW)
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the size limit, otherwise a sort-merge join hint."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def skew_aware_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table unique on ``key``, splitting skewed keys in ``rows`` across tasks.

    Adaptive query execution only handles skew if both sides come directly from a shuffle. A table
    just grouped by the key would not be reshuffled, so the key's hash is added to force a shuffle.
    """
    rows, lookup = (side.withColumn("key_hash", F.hash(key)) for side in (rows, lookup))
    return rows.join(lookup, ["key_hash", key], "left").drop("key_hash")


def filter_by_values(
    rows: DataFrame, lookup: DataFrame, column: str, exactly: bool = False
) -> DataFrame:
    """Filter ``rows`` to those whose string ``column`` value appears in ``lookup``.

    Pushes down a min/max range filter and broadcasts the values to avoid shuffling ``rows``. If the
    values are too large to broadcast, only the range filter applies and unmatched rows may remain.
    Set ``exactly`` to fall back to a sort-merge semi-join in that case.
    """
    values = lookup.select(column).distinct()
    size_expr = F.sum(F.octet_length(column) + _HASH_TABLE_BYTES_PER_ROW)
    # Collect the bounds as binary so they stay exact even if they are not valid UTF-8.
    lower_bound = F.min(column).cast("binary")
    upper_bound = F.max(column).cast("binary")
    size_bytes, *bounds = values.agg(size_expr, lower_bound, upper_bound).first()
    in_range = rows.filter(
        F.col(column).between(*(F.lit(bound).cast("string") for bound in bounds))
    )
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return in_range.join(F.broadcast(values), column, "left_semi")
    return (
        in_range.join(values.hint("merge"), column, "left_semi")
        if exactly
        else in_range
    )


def anti_join_history(
    rows: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is absent from a much larger ``history`` table.

    The first key column should have low cardinality, such as a batch timestamp. History is
    prefiltered on it, so only matching history is shuffled regardless of the number of keys.
    """
    existing_keys = filter_by_values(history.select(*key), rows, key[0]).distinct()
    return rows.join(existing_keys, list(key), "left_anti")
