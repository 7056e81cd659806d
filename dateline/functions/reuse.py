"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how many downstream filters use it.

    During predicate pushdown, Catalyst inlines a projected expression into every predicate, so
    ten null checks on a parsed message would parse it ten times. Predicates on a generated column
    are not pushed below its generator. Use the result as a top-level column, not a subexpression.
    """
    return F.explode(F.array(value))
