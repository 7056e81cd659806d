"""Evaluate the topic model on held-out data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateline.models.features import TextFeatures
from dateline.models.naive_bayes import TopicModel, merge_feature_counts, count_features
from dateline.models.scoring import Classifier
from dateline.runtime import materialize

SMOOTHINGS = (0.01, 0.1, 1.0)
N_FOLDS = 3

# Naive Bayes is overconfident, so the useful thresholds are concentrated just below 1.
THRESHOLDS = (0.0, 0.6, 0.9, 0.99, 0.9999, 0.999999)


def predict(model: TopicModel, test_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` class to each test row and drop ``text``."""
    return Classifier(model).classify(test_df, into="predicted").drop("text")


def accuracy(model: TopicModel, predictions: DataFrame) -> DataFrame:
    """Return a single row with the model's accuracy and the majority-class baseline."""
    majority_class = F.lit(next(iter(model.classes), None))
    n_test = F.count("*")
    n_correct = F.count_if(F.col("predicted") == F.col("category"))
    n_majority = F.count_if(F.col("category") == majority_class)
    return predictions.agg(
        F.lit(model.n_texts).cast("long").alias("n_train"),
        n_test.alias("n_test"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_test).alias("accuracy"),
        F.try_divide(n_majority, n_test).alias("baseline_accuracy"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per (true, predicted) class pair, with each pair's share of the true class."""
    true_class_total = F.sum("n_rows").over(Window.partitionBy("category"))
    return _pair_counts(predictions).withColumn(
        "share", F.col("n_rows") / true_class_total
    )


def precision_and_recall(model: TopicModel, predictions: DataFrame) -> DataFrame:
    """Return precision, recall and F1 for every training or test class, or null where undefined."""
    training_classes = model.counts.filter(F.col("feature").isNull()).select("category")
    n_rows = F.col("n_rows")
    true_class_counts = F.struct(
        "category",
        n_rows.alias("n_true"),
        F.lit(0).alias("n_predicted"),
        F.when(F.col("predicted") == F.col("category"), n_rows).alias("n_correct"),
    )
    predicted_class_counts = F.struct(
        F.col("predicted").alias("category"),
        F.lit(0).alias("n_true"),
        n_rows.alias("n_predicted"),
        F.lit(0).alias("n_correct"),
    )
    count_columns = ("n_true", "n_predicted", "n_correct")
    n_true, n_predicted, n_correct = map(F.col, count_columns)
    return (
        _pair_counts(predictions)
        .select(F.inline(F.array(true_class_counts, predicted_class_counts)))
        .unionByName(training_classes, allowMissingColumns=True)
        .groupBy("category")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
        .withColumns(
            {
                "precision": F.try_divide(n_correct, n_predicted),
                "recall": F.try_divide(n_correct, n_true),
                "f1": F.try_divide(2 * n_correct, n_true + n_predicted),
            }
        )
    )


def accuracy_by_confidence(
    model: TopicModel, test_df: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Return the coverage and accuracy of predictions at or above each confidence threshold."""
    scored = Classifier(model).classify_with_confidence(
        test_df.withColumnRenamed("category", "true_class")
    )
    is_correct = F.col("category") == F.col("true_class")

    def build_metrics(threshold: float) -> Column:
        is_accepted = F.col("confidence") >= threshold
        return F.struct(
            F.lit(float(threshold)).alias("min_confidence"),
            F.count_if(is_accepted).alias("n_kept"),
            F.try_divide(F.count_if(is_accepted), F.count("*")).alias("kept_share"),
            F.try_divide(
                F.count_if(is_accepted & is_correct), F.count_if(is_accepted)
            ).alias("accuracy"),
        )

    return scored.agg(F.array(*map(build_metrics, thresholds)).alias("tallies")).select(
        F.inline("tallies")
    )


def cross_validate(
    df: DataFrame,
    features: TextFeatures,
    smoothings: Sequence[float] = SMOOTHINGS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy for each smoothing value and fold.

    Regardless of the number of folds and smoothing values, each text is tokenized only twice: once
    for feature counting and once for scoring.
    """
    folds_df = df.withColumn("fold", F.pmod("record_id", F.lit(n_folds)).cast("int"))
    counts = materialize(count_features(folds_df, features, "fold"))
    candidates = {f"candidate_{i}": value for i, value in enumerate(smoothings)}

    def predict_fold(fold: int) -> DataFrame:
        model = TopicModel.from_counts(
            merge_feature_counts(counts.filter(F.col("fold") != fold)), features
        )
        return Classifier(model).classify_with(
            folds_df.filter(F.col("fold") == fold), candidates
        )

    fold_ids = df.sparkSession.range(n_folds).select(
        F.col("id").cast("int").alias("fold")
    )
    results = (
        F.struct(
            F.lit(float(smoothing)).alias("smoothing"),
            "fold",
            F.count("category").alias("n_rows"),
            F.count_if(F.col(name) == F.col("category")).alias("n_correct"),
        )
        for name, smoothing in candidates.items()
    )
    return (
        reduce(DataFrame.union, map(predict_fold, range(n_folds)))
        .unionByName(fold_ids, allowMissingColumns=True)
        .groupBy("fold")
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("accuracy", F.try_divide("n_correct", "n_rows"))
    )


def _pair_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("category", "predicted").agg(
        F.count("*").alias("n_rows")
    )
