"""Training job: fit and save a topic model on the corpora, then score the held-out set."""

import logging

from pyspark.sql import DataFrame

from dateline.models import evaluation
from dateline.models.features import TextFeatures
from dateline.models.naive_bayes import SMOOTHING, TopicModel
from dateline.models.scoring import Classifier
from dateline.operators import corpus
from dateline.runtime import materialize
from dateline.sources.quarantine import quarantine_rows

log = logging.getLogger(__name__)


def train(
    training_set: DataFrame,
    features: TextFeatures,
    model_dir: str,
    smoothing: float = SMOOTHING,
) -> TopicModel:
    """Fit on the training split, overwrite any saved model and return the reloaded model."""
    train_df, _ = corpus.split(training_set)
    return _fit_and_save(train_df, features, model_dir, smoothing)


def train_and_evaluate(
    training_set: DataFrame,
    features: TextFeatures,
    model_dir: str,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Train, log the held-out accuracy, and return the saved model's held-out predictions."""
    model = train(training_set, features, model_dir, smoothing)
    _, held_out_df = corpus.split(training_set)
    predictions = materialize(evaluation.predict(model, held_out_df))
    log.info(
        "Held-out result: %s", evaluation.accuracy(model, predictions).first().asDict()
    )
    return predictions


def retrain(
    training_set: DataFrame,
    new_data: DataFrame,
    model_dir: str,
    quarantine_dir: str,
    rules: corpus.LabelRules = corpus.DEFAULT_RULES,
) -> DataFrame:
    """Retrain on the training split plus all of ``new_data`` and overwrite the saved model.

    Returns the held-out rows with ``predicted_before`` and ``predicted_after`` columns. The model
    is refitted from scratch, so a rerun does not double-count records.
    """
    old_model = TopicModel.load(training_set.sparkSession, model_dir)
    lines = corpus.split_json_lines(new_data)
    quarantine_rows(
        corpus.find_malformed_lines(lines), quarantine_dir, "malformed corpus lines"
    )
    new_train_df = corpus.combine_training_corpora(
        corpus.with_content_id(corpus.parse_labelled_records(lines)),
        corpus.with_content_id(corpus.parse_war_records(new_data)),
        rules,
    )
    train_df, held_out_df = corpus.split(training_set)
    new_model = _fit_and_save(
        train_df.unionByName(new_train_df),
        old_model.features,
        model_dir,
        old_model.smoothing,
    )

    old_predictions = Classifier(old_model).classify(
        held_out_df, into="predicted_before"
    )
    return (
        Classifier(new_model)
        .classify(old_predictions, into="predicted_after")
        .drop("text")
    )


def _fit_and_save(
    train_df: DataFrame, features: TextFeatures, model_dir: str, smoothing: float
) -> TopicModel:
    model = TopicModel.fit_and_save(train_df, features, model_dir, smoothing)
    log.info(
        "Saved %d classes in %s: %s", len(model.classes), model_dir, model.class_sizes
    )
    return model
