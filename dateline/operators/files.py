"""Handle file size skew in tables that store one whole file per row."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_FILE_BYTES = 1 << 20


def expand_and_rebalance(
    files: DataFrame, content_col: str, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files into rows with ``expand`` and rebalance the rows from large files.

    Each file is split by a single task, but the expensive parsing that follows can run in parallel.
    Rows from smaller files are not shuffled, as scanning ``files`` twice is much cheaper.
    """
    is_large = (F.octet_length(content_col) > LARGE_FILE_BYTES).eqNullSafe(True)
    return expand(files.filter(~is_large)).union(
        expand(files.filter(is_large)).hint("rebalance")
    )
