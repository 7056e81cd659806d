"""Topic model: multinomial Naive Bayes on TF-IDF weights, stored as a table of counts.

All parameters derive from two integers per class and feature: term frequency and document
frequency. Training is therefore a single aggregation, and the vocabulary need not fit on one
machine. The counts are also additive, so cross-validation only has to count each fold once.
"""

import math
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dateline.models.features import TextFeatures
from dateline.models.store import open_model, saving_model
from dateline.runtime import collect_at_most, materialize
from dateline.sources.folders import Folder

SMOOTHING = 1.0
MAX_CLASSES = 10_000

_MODEL_KIND = "naive_bayes"
_BYTES_PER_STRING = 64


def count_features(df: DataFrame, features: TextFeatures, *group_by: str) -> DataFrame:
    """Count occurrences (``n_uses``) and texts (``n_docs``) per ``group_by``, category and feature.

    Each text is also counted once under a null sentinel feature, whose ``n_docs`` is the class size.
    """
    # The extra count makes arrays_zip pad the features with the null sentinel.
    feature_counts = F.arrays_zip("features", F.array_append("counts", 0.0))
    return (
        features.with_bag(df)
        .select(
            *group_by, "category", F.inline(feature_counts).alias("feature", "n_terms")
        )
        .groupBy(*group_by, "category", "feature")
        .agg(
            F.sum(F.col("n_terms").cast("long")).alias("n_uses"),
            F.count("*").alias("n_docs"),
        )
    )


def merge_feature_counts(counts: DataFrame) -> DataFrame:
    """Sum the ``count_features`` results of several datasets by category and feature."""
    return counts.groupBy("category", "feature").agg(
        F.sum("n_uses").alias("n_uses"), F.sum("n_docs").alias("n_docs")
    )


def inverse_document_frequency(n_texts: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a feature that appears in ``doc_freq`` of ``n_texts`` texts."""
    return F.ln((n_texts + 1) / (doc_freq + 1))


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A fitted Naive Bayes model. See ``dateline.models.scoring`` for inference.

    ``class_sizes`` holds the number of training texts per class, in the order used to break score
    ties: by descending size, then by name.
    """

    features: TextFeatures
    counts: DataFrame
    class_sizes: dict[str, int]
    smoothing: float = SMOOTHING

    @classmethod
    def from_counts(
        cls, counts: DataFrame, features: TextFeatures, smoothing: float = SMOOTHING
    ) -> "TopicModel":
        """Build a model from ``count_features`` output, which should be cheap to scan."""
        if smoothing <= 0:
            raise ValueError("The smoothing must be positive.")
        sizes = counts.filter(F.col("feature").isNull()).select("category", "n_docs")
        sorted_sizes = sizes.orderBy(F.desc("n_docs"), "category")
        class_sizes = dict(collect_at_most(sorted_sizes, MAX_CLASSES, "classes"))
        return cls(features, counts, class_sizes, smoothing)

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: TextFeatures, smoothing: float = SMOOTHING
    ) -> "TopicModel":
        """Train on ``(category, text)`` rows in a single pass."""
        return cls.from_counts(
            materialize(count_features(train_df, features)), features, smoothing
        )

    @classmethod
    def fit_and_save(
        cls,
        train_df: DataFrame,
        features: TextFeatures,
        path: str,
        smoothing: float = SMOOTHING,
    ) -> "TopicModel":
        """Train a model, write it directly to ``path`` as the latest version, and load it back.

        Jobs using an earlier version are unaffected. Nothing is published if the input is empty.
        """
        spark = train_df.sparkSession
        with saving_model(spark, path, _MODEL_KIND) as (staging_dir, settings):
            count_features(train_df, features).write.parquet(staging_dir / "counts")
            model = cls.from_counts(
                _read_counts(staging_dir, features), features, smoothing
            )
            if not model.classes:
                raise ValueError("There are no texts to train on.")
            settings.update(
                asdict(features), smoothing=smoothing, class_sizes=model.class_sizes
            )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load the latest model under ``path``, with its feature configuration and class names."""
        model_dir, settings = open_model(spark, path, _MODEL_KIND)
        features = TextFeatures.from_settings(settings)
        counts = _read_counts(model_dir, features)
        return cls(features, counts, settings["class_sizes"], settings["smoothing"])

    @property
    def classes(self) -> list[str]:
        """The class names, in the order used by all score arrays."""
        return list(self.class_sizes)

    @cached_property
    def class_names(self) -> Column:
        """``classes`` as an array column."""
        return F.lit(self.classes).cast("array<string>")

    @property
    def n_texts(self) -> int:
        """The number of training texts, including those with no terms."""
        return sum(self.class_sizes.values())

    @property
    def n_features(self) -> int:
        """The number of hash buckets, or the vocabulary size if hashing is disabled."""
        return self.features.num_buckets or max(1, self._vocabulary_size.n_terms)

    @property
    def dense_bytes(self) -> int:
        """The estimated size of the model as a dense matrix of classes by observed features."""
        vocab_size = self._vocabulary_size
        return 8 * len(self.classes) * (vocab_size.n_terms + 1) + (
            vocab_size.n_bytes or 0
        )

    def fits_in(self, max_bytes: int) -> bool:
        """Check if the dense matrix fits in ``max_bytes``, skipping the scan if all buckets fit."""
        bytes_per_bucket = 8 * len(self.classes) + 2 * _BYTES_PER_STRING
        if (
            self.features.hashed
            and bytes_per_bucket * (self.n_features + 1) <= max_bytes
        ):
            return True
        return self.dense_bytes <= max_bytes

    @cached_property
    def _vocabulary_size(self) -> Row:
        terms = self.counts.select("feature").distinct()
        n_bytes = F.sum(F.octet_length("feature") + _BYTES_PER_STRING).alias("n_bytes")
        return terms.agg(F.count("feature").alias("n_terms"), n_bytes).first()

    @property
    def unseen_idf(self) -> float:
        """The IDF of a feature not seen in training. Without hashing, such terms are ignored."""
        return math.log(self.n_texts + 1) if self.features.hashed else 0.0

    def log_priors(self, smoothing: float) -> list[float]:
        """Return each class's smoothed log prior, which is its score for a text with no terms."""
        total = self.n_texts + smoothing * len(self.classes)
        return [
            math.log((size + smoothing) / total) for size in self.class_sizes.values()
        ]

    def weights(self) -> DataFrame:
        """Return the counts with global ``doc_freq`` and ``idf``, and per-class ``weight_sum``."""
        doc_freq = F.sum("n_docs").over(Window.partitionBy("feature"))
        return (
            self.counts.filter(F.col("feature").isNotNull())
            .withColumn("doc_freq", doc_freq)
            .withColumn(
                "idf",
                inverse_document_frequency(F.lit(self.n_texts), F.col("doc_freq")),
            )
            .withColumn("weight_sum", F.col("n_uses") * F.col("idf"))
        )

    @cached_property
    def total_weights(self) -> list[float]:
        """Each class's total ``weight_sum`` across all features."""
        totals = dict(
            self.weights().groupBy("category").agg(F.sum("weight_sum")).collect()
        )
        return [totals.get(name, 0.0) for name in self.classes]

    def parameters(self) -> DataFrame:
        """Return the log likelihood and log prior for each observed (class, feature) pair.

        ``log_unseen`` is the log likelihood of any feature not observed in that class.
        """
        smoothed_total = (
            self._of_class(self.total_weights) + self.smoothing * self.n_features
        )
        return self.weights().select(
            "category",
            "feature",
            "weight_sum",
            F.ln((F.col("weight_sum") + self.smoothing) / smoothed_total).alias(
                "log_likelihood"
            ),
            F.ln(self.smoothing / smoothed_total).alias("log_unseen"),
            self._of_class(self.log_priors(self.smoothing)).alias("log_prior"),
        )

    def _of_class(self, values: list[float]) -> Column:
        values_by_class = F.map_from_arrays(self.class_names, F.lit(values))
        return values_by_class.cast("map<string, double>")[F.col("category")]


def _read_counts(model_dir: Folder, features: TextFeatures) -> DataFrame:
    feature_type = "int" if features.hashed else "string"
    schema = f"category string, feature {feature_type}, n_uses bigint, n_docs bigint"
    return model_dir.spark.read.schema(schema).parquet(model_dir / "counts")
