"""Versioned model storage. Each save creates a new version, and loading reads the latest."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from dateline.sources.folders import Folder, version_name

_SETTINGS_FILE = "model.json"


class ModelNotFoundError(FileNotFoundError):
    """Raised when a job requires a saved model and none exists at the given path."""


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a saved model exists. Empty directories and incomplete saves do not count."""
    return Folder(spark, path).latest_version() > 0


def require_model(spark: SparkSession, path: str) -> None:
    """Raise ``ModelNotFoundError`` if there is no saved model under ``path``."""
    if not has_model(spark, path):
        raise ModelNotFoundError(f"There is no saved model in {path}. Train one first.")


def open_model(spark: SparkSession, path: str, kind: str) -> tuple[Folder, dict]:
    """Return the directory and settings of the latest model version, validating its ``kind``."""
    require_model(spark, path)
    root = Folder(spark, path)
    model_dir = Folder(spark, root / version_name(root.latest_version()))
    settings = model_dir.read_json(_SETTINGS_FILE)
    if settings["kind"] != kind:
        raise ValueError(
            f"{path} holds a {settings['kind']} model, not a {kind} model."
        )
    return model_dir, settings


@contextmanager
def saving_model(
    spark: SparkSession, path: str, kind: str
) -> Iterator[tuple[Folder, dict]]:
    """Yield a staging directory and settings to fill in. Any existing model must match ``kind``."""
    if has_model(spark, path):
        open_model(spark, path, kind)
    settings = {"kind": kind}
    with Folder(spark, path).publish() as staging_dir:
        yield staging_dir, settings
        staging_dir.write_json(_SETTINGS_FILE, settings)
