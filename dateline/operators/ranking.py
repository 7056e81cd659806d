"""Deduplication and ranking helpers that reduce skewed groups before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Each task shuffles one row per key."""
    return _one_per_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Nulls sort lowest."""
    return _one_per_key(df, key_cols, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(values, F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*key_cols, "picked.*").select(*df.columns)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit before and after the shuffle, so a task sends up to ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Only these move to a single partition."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def count_articles(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the rows in each group as ``n_articles``."""
    return df.groupBy(*group_cols).agg(F.count("*").alias("n_articles"))


def most_frequent(label_col: str, count_col: str = "n_articles") -> Column:
    """Aggregate to the label with the highest positive count; ties go to the smaller label."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("behind"), F.col(label_col).alias("label")
    )
    return F.min(F.when(F.col(count_col) > 0, sort_key))["label"]


def grand_total(df: DataFrame, count_col: str = "n_articles") -> Column:
    """Return the sum of a column over all rows as a scalar subquery."""
    return df.agg(F.sum(count_col)).scalar()
