"""Queries that train, explain and evaluate topic models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dateline.jobs import training
from dateline.models import evaluation, vocabulary
from dateline.models.features import NUM_BUCKETS
from dateline.models.logistic import MAX_ITERATIONS, TOLERANCE, LogisticTopicModel
from dateline.models.naive_bayes import TopicModel
from dateline.operators.corpus import split
from dateline.plans.inputs import (
    get_or_train_serving_model,
    build_text_features,
    load_training_set,
)
from dateline.sources.tables import Tables
from dateline.sources.workspace import Workspace


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per document and hash bucket, fitting IDF on the training split."""
    model, labelled_df = _fit(spark, data_dir)
    weights_df = vocabulary.tfidf_weights(model, labelled_df, "corpus", "record_id")
    return weights_df.withColumnRenamed("feature", "bucket")


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Naive Bayes topic model and return its parameters per class and hash bucket."""
    model, _ = _fit(spark, data_dir)
    return model.parameters().withColumnRenamed("feature", "bucket")


def train_topic_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save the TF-IDF Naive Bayes topic model, and return holdout predictions."""
    tables = Tables(spark, data_dir)
    model_dir = Workspace(spark, output_dir).model_dir
    return training.train_and_evaluate(
        load_training_set(tables), build_text_features(tables), model_dir
    )


def vocabulary_topic_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save an unhashed (collision-free) topic model, and return holdout predictions."""
    tables = Tables(spark, data_dir)
    model_dir = Workspace(spark, output_dir) / "models/vocabulary"
    features = build_text_features(tables, num_buckets=None)
    return training.train_and_evaluate(load_training_set(tables), features, model_dir)


def logistic_topic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    num_buckets: int = NUM_BUCKETS,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a logistic regression challenger model, and score the same holdout set."""
    tables = Tables(spark, data_dir)
    train_df, holdout_df = split(load_training_set(tables))
    stop_words = tables.stop_words()
    challenger = LogisticTopicModel.fit(
        train_df, stop_words, num_buckets, tolerance, max_iterations
    )
    challenger.save(spark, Workspace(spark, output_dir) / "models/challenger")
    return challenger.classify(holdout_df).drop("text")


def retrain_with_new_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the incoming corpus files, and compare old and new holdout predictions."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return training.retrain(
        load_training_set(tables),
        tables.read("corpus_files", spread=True),
        get_or_train_serving_model(tables, workspace),
        workspace.quarantine("corpus_lines"),
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's holdout accuracy and the majority-class baseline."""
    model, labelled_df = _fit(spark, data_dir)
    return evaluation.accuracy(model, _predict_held_out(model, labelled_df))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's confusion matrix on the holdout set."""
    return evaluation.confusion_matrix(_predict_held_out(*_fit(spark, data_dir)))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic precision, recall and F1 to show which dashboard topics are reliable."""
    model, labelled_df = _fit(spark, data_dir)
    return evaluation.precision_and_recall(model, _predict_held_out(model, labelled_df))


def accuracy_by_confidence(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = evaluation.THRESHOLDS,
) -> DataFrame:
    """Compute holdout coverage and accuracy per confidence threshold, for threshold tuning."""
    model, labelled_df = _fit(spark, data_dir)
    _, holdout_df = split(labelled_df)
    return evaluation.accuracy_by_confidence(model, holdout_df, thresholds)


def cross_validate_smoothing(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothings: Sequence[float] = evaluation.SMOOTHINGS,
) -> DataFrame:
    """Compute three-fold cross-validation accuracy per smoothing value on the training split."""
    tables = Tables(spark, data_dir)
    train_df, _ = split(load_training_set(tables))
    return evaluation.cross_validate(train_df, build_text_features(tables), smoothings)


def telling_terms_per_class(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Return the top ``k`` terms per topic by total TF-IDF weight in the training split."""
    tables = Tables(spark, data_dir)
    train_df, _ = split(load_training_set(tables))
    return vocabulary.top_terms_per_class(train_df, tables.stop_words(), k)


def unseen_term_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of articles, which signals when to retrain."""
    tables = Tables(spark, data_dir)
    train_df, _ = split(load_training_set(tables))
    articles_df = tables.read("indexed_articles", spread=True)
    return vocabulary.unseen_term_rate(articles_df, train_df, tables.stop_words())


def _fit(spark: SparkSession, data_dir: str) -> tuple[TopicModel, DataFrame]:
    tables = Tables(spark, data_dir)
    labelled_df = load_training_set(tables)
    train_df, _ = split(labelled_df)
    return TopicModel.fit(train_df, build_text_features(tables)), labelled_df


def _predict_held_out(model: TopicModel, rows: DataFrame) -> DataFrame:
    _, holdout_df = split(rows)
    return evaluation.predict(model, holdout_df)
