"""Quarantine storage, so that invalid input is retained rather than dropped."""

import logging

from pyspark.sql import DataFrame

from dateline.sources.folders import publish_rows

log = logging.getLogger(__name__)


def quarantine_rows(invalid_df: DataFrame, path: str, label: str) -> DataFrame:
    """Write a run's invalid rows to quarantine, log the count if nonzero, and read them back."""
    quarantined_df = publish_rows(invalid_df, path)
    if n_rows := quarantined_df.count():
        log.warning("Set %d %s aside in %s", n_rows, label, path)
    return quarantined_df
