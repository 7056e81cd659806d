"""Bag-of-words feature extraction for the text models."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.functions.reuse import once
from dateline.functions.text import terms

NUM_BUCKETS = 250_000


@dataclass(frozen=True)
class TextFeatures:
    """Extracts terms and hashes them into ``num_buckets`` buckets. None disables hashing."""

    stop_words: tuple[str, ...]
    num_buckets: int | None = NUM_BUCKETS

    @classmethod
    def from_settings(cls, settings: dict) -> "TextFeatures":
        """Restore the feature configuration from saved JSON settings."""
        return cls(tuple(settings["stop_words"]), settings["num_buckets"])

    @property
    def hashed(self) -> bool:
        """Whether features are hash bucket indices rather than raw terms."""
        return self.num_buckets is not None

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``vector``: the hashed term frequencies of ``text`` as a sparse MLlib vector."""
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="vector", numFeatures=self.num_buckets
        )
        tokenized = df.withColumn("terms", terms("text", self.stop_words))
        return hashing_tf.transform(tokenized).drop("terms")

    def with_bag(self, df: DataFrame) -> DataFrame:
        """Add the distinct ``features`` of ``text`` and their ``counts``, without a shuffle."""
        if self.hashed:
            vectorized = self.with_vector(df).withColumn(
                "sparse", once(F.unwrap_udt("vector"))
            )
            bag_columns = {
                "features": F.col("sparse.indices"),
                "counts": F.col("sparse.values"),
            }
            return vectorized.withColumns(bag_columns).drop("vector", "sparse")

        # Run-length encode the sorted terms: each count is the gap between consecutive run ends.
        run_ends = F.transform(
            "sorted",
            lambda term, i: F.when(~term.eqNullSafe(F.get("sorted", i + 1)), i),
        )
        bag_columns = {
            "features": F.transform("ends", lambda end: F.get("sorted", end)),
            "counts": F.transform(
                "ends",
                lambda end, i: (end - F.coalesce(F.get("ends", i - 1), F.lit(-1))).cast(
                    "double"
                ),
            ),
        }
        return (
            df.withColumn("sorted", once(F.sort_array(terms("text", self.stop_words))))
            .withColumn("ends", once(F.array_compact(run_ends)))
            .withColumns(bag_columns)
            .drop("sorted", "ends")
        )

    def explode(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        """Return one row per text and ``feature``, with count ``n_terms`` and ``keep_columns``."""
        feature_counts = F.inline(F.arrays_zip("features", "counts")).alias(
            "feature", "n_terms"
        )
        exploded = self.with_bag(df).select(*keep_columns, feature_counts)
        return exploded.withColumn("n_terms", F.col("n_terms").cast("long"))
