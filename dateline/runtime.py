"""Cluster runtime helpers for shared storage, checkpointing, caching and task serialization."""

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dateline-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/dateline-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is kept, so lost partitions are recomputed."""
    # Let AQE coalesce, or even a tiny cached result keeps the full shuffle partition count.
    coalesce_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_setting(frame.sparkSession, coalesce_conf_key, "true"):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def collect_at_most(frame: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows.

    A session config derived from ``label``, such as ``spark.dateline.max.stop_words``, overrides
    ``limit``, so it can be increased for any job, query or command.
    """
    conf_key = f"spark.dateline.max.{label.replace(' ', '_')}"
    limit = int(frame.sparkSession.conf.get(conf_key, str(limit)))
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit} {label}. Raise {conf_key} to allow more."
        )
    return rows


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
