"""Shared inputs for the model queries: the training set, text features and saved model."""

from pyspark.sql import DataFrame

from dateline.jobs import training
from dateline.models.features import NUM_BUCKETS, TextFeatures
from dateline.models.store import has_model
from dateline.operators.corpus import (
    DEFAULT_RULES,
    LabelRules,
    combine_training_corpora,
)
from dateline.sources.tables import Tables
from dateline.sources.workspace import Workspace


def load_training_set(
    tables: Tables, rules: LabelRules = DEFAULT_RULES, spread: bool = True
) -> DataFrame:
    """Build the training set from the labelled and war corpus tables."""
    labelled_df = tables.read("labelled_news", spread)
    war_df = tables.read("war_news", spread)
    return combine_training_corpora(labelled_df, war_df, rules)


def build_text_features(
    tables: Tables, num_buckets: int | None = NUM_BUCKETS
) -> TextFeatures:
    """Create the text feature extractor using the stop words from ``tables``."""
    return TextFeatures(tables.stop_words(), num_buckets)


def get_or_train_serving_model(tables: Tables, workspace: Workspace) -> str:
    """Return the workspace's model directory, training a model first if none exists."""
    if not has_model(workspace.spark, workspace.model_dir):
        training.train(
            load_training_set(tables), build_text_features(tables), workspace.model_dir
        )
    return workspace.model_dir
