"""Challenger topic model: multinomial logistic regression on hashed terms."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.models.features import NUM_BUCKETS, TextFeatures
from dateline.models.naive_bayes import MAX_CLASSES
from dateline.models.store import open_model, saving_model
from dateline.runtime import collect_at_most, materialize

log = logging.getLogger(__name__)

# MLlib stops when the total improvement over the last 20 iterations is below this fraction of the
# initial loss. The iteration limit is only a safeguard against non-convergence.
TOLERANCE = 1e-2
MAX_ITERATIONS = 1_000

# L2 penalty weight in units of training texts, so regularization weakens as the corpus grows.
PENALTY_IN_TEXTS = 0.1

_MODEL_KIND = "logistic"


@dataclass(frozen=True, eq=False)
class LogisticTopicModel:
    """A fitted regression with its feature configuration, class names and convergence status."""

    features: TextFeatures
    classes: list[str]
    regression: PipelineModel
    converged: bool

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stop_words: tuple[str, ...],
        num_buckets: int = NUM_BUCKETS,
        tolerance: float = TOLERANCE,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "LogisticTopicModel":
        """Train on ``(category, text)`` rows, logging a warning if the loss does not converge.

        Each iteration aggregates a dense gradient, so vectors only cover buckets seen in training.
        L2 normalization keeps very long texts from dominating.
        """
        features = TextFeatures(stop_words, num_buckets)
        examples = materialize(
            _with_buckets(features, train_df).select("category", "buckets")
        )
        class_sizes = dict(
            collect_at_most(
                examples.groupBy("category").count(), MAX_CLASSES, "classes"
            )
        )
        if not class_sizes:
            raise ValueError("There are no texts to train on.")
        classes = sorted(class_sizes)
        label = F.array_position(F.lit(classes), F.col("category")) - 1
        stages = [
            CountVectorizer(
                inputCol="buckets", outputCol="vector", vocabSize=num_buckets
            ),
            Normalizer(inputCol="vector", outputCol="unit_vector"),
            LogisticRegression(
                featuresCol="unit_vector",
                family="multinomial",
                tol=tolerance,
                maxIter=max_iterations,
                regParam=PENALTY_IN_TEXTS / sum(class_sizes.values()),
                standardization=False,
            ),
        ]
        regression = Pipeline(stages=stages).fit(examples.withColumn("label", label))
        converged = regression.stages[-1].summary.totalIterations < max_iterations
        if not converged:
            log.warning(
                "The regression has not converged after %d iterations", max_iterations
            )
        return cls(features, classes, regression, converged)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticTopicModel":
        """Load the latest model version under ``path``."""
        model_dir, settings = open_model(spark, path, _MODEL_KIND)
        features = TextFeatures.from_settings(settings)
        regression = PipelineModel.load(model_dir / "regression")
        return cls(features, settings["classes"], regression, settings["converged"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version. Fails if ``path`` holds another kind, such as the serving model."""
        with saving_model(spark, path, _MODEL_KIND) as (staging_dir, settings):
            settings.update(
                asdict(self.features), classes=self.classes, converged=self.converged
            )
            self.regression.save(staging_dir / "regression")

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``predicted`` and its probability as ``confidence``."""
        return self.regression.transform(_with_buckets(self.features, df)).select(
            *df.columns,
            F.get(F.lit(self.classes), F.col("prediction").cast("int")).alias(
                "predicted"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )


def _with_buckets(features: TextFeatures, df: DataFrame) -> DataFrame:
    """Add ``buckets``: the text's hash bucket indices as strings, one per term occurrence."""
    repeated_buckets = F.zip_with(
        "features",
        "counts",
        lambda bucket, n: F.array_repeat(bucket.cast("string"), n.cast("int")),
    )
    return features.with_bag(df).withColumn("buckets", F.flatten(repeated_buckets))
