"""Score texts with the topic model.

If the class-by-feature matrix is small enough, it is broadcast to avoid a shuffle. Larger models,
such as those with an open vocabulary over a large corpus, stay distributed and are joined to the
input. Both strategies produce the same scores and support streaming DataFrames.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType

from dateline.models.naive_bayes import TopicModel
from dateline.operators.joins import MAX_BROADCAST_BYTES
from dateline.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Scores are rounded to this many decimals so that ties do not depend on summation order.
_TIE_DECIMALS = 9

# Number of groups per shuffle partition used to sum the term scores of a streaming DataFrame.
_GROUPS_PER_PARTITION = 16


class Classifier:
    """Scores the ``text`` column of any number of DataFrames, preparing the model only once."""

    def __init__(
        self, model: TopicModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.model = model
        can_broadcast = model.fits_in(max_broadcast_bytes)
        self._scorer = _BroadcastScorer(model) if can_broadcast else _JoinScorer(model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Create a classifier from the latest model under ``path``. Fails if there is none."""
        return cls(TopicModel.load(spark, path))

    def classify(self, df: DataFrame, into: str = "category") -> DataFrame:
        """Add the predicted class, breaking ties by descending class size, then by name."""
        return self.classify_with(df, {into: self.model.smoothing})

    def classify_with(
        self, df: DataFrame, smoothings: Mapping[str, float]
    ) -> DataFrame:
        """Add one prediction column per smoothing value, tokenizing each text only once."""
        scored = self._scorer.add_scores(df, smoothings)
        quantized = scored.withColumns(
            {name: _quantize_scores(name) for name in smoothings}
        )
        return quantized.withColumns(
            {name: self._name(_argmax(name)) for name in smoothings}
        )

    def classify_with_confidence(self, df: DataFrame) -> DataFrame:
        """Add ``category``, ``runner_up``, the top ``score`` and its posterior ``confidence``."""
        other_scores = F.transform(
            "standings", lambda score, i: F.when(i != F.col("best"), score)
        )
        sum_exp = F.aggregate(
            "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("score"))
        )
        return (
            self._scorer.add_scores(df, {"scores": self.model.smoothing})
            .withColumns(
                {
                    "standings": _quantize_scores("scores"),
                    "score": F.array_max("scores"),
                }
            )
            .withColumn("best", _argmax("standings"))
            .withColumn("others", other_scores)
            .withColumns(
                {
                    "category": self._name(F.col("best")),
                    "runner_up": self._name(_argmax("others")),
                    "confidence": F.try_divide(F.lit(1), sum_exp),
                }
            )
            .drop("scores", "standings", "best", "others")
        )

    def _name(self, class_index: Column) -> Column:
        return F.get(self.model.class_names, class_index)


def _quantize_scores(scores_column: str) -> Column:
    return F.transform(scores_column, lambda score: F.rint(score * 10.0**_TIE_DECIMALS))


def _argmax(scores_column: str) -> Column:
    return (F.array_position(scores_column, F.array_max(scores_column)) - 1).cast("int")


class _ScoreMatrix(NamedTuple):
    """Per-occurrence scores by class and feature. Unseen features use the last column."""

    known_features: pd.Index
    per_occurrence: np.ndarray
    log_priors: np.ndarray

    def score(self, features: pa.ListArray, counts: pa.ListArray) -> pa.ListArray:
        n_texts = len(features)
        feature_ids = self.known_features.get_indexer(
            features.flatten().to_numpy(False)
        )
        term_counts = counts.flatten().to_numpy()
        text_ids = np.repeat(np.arange(n_texts), features.value_lengths().to_numpy())
        scores = np.tile(self.log_priors, (n_texts, 1))
        for class_index, row in enumerate(self.per_occurrence):
            scores[:, class_index] += np.bincount(
                text_ids, row[feature_ids] * term_counts, n_texts
            )
        offsets = np.arange(n_texts + 1, dtype=np.int32) * len(self.log_priors)
        return pa.ListArray.from_arrays(offsets, scores.ravel())


class _BroadcastScorer:
    """Scores texts with a broadcast dense matrix. ``Classifier`` checks its size beforehand."""

    def __init__(self, model: TopicModel):
        self.model = model
        class_index = F.array_position(model.class_names, F.col("category")) - 1
        counts = model.counts.dropna(subset="feature").withColumn(
            "category", class_index.cast("short")
        )
        table = counts.select("category", "feature", "n_uses", "n_docs").toArrow()
        class_indices, features, n_uses, n_docs = (
            column.to_numpy() for column in table.columns
        )
        feature_ids, known_features = pd.factorize(features)
        idf = np.log((model.n_texts + 1) / (np.bincount(feature_ids, n_docs) + 1))
        self.known_features = pd.Index(known_features)
        self.idf = np.append(idf, model.unseen_idf)
        self.weight_sums = np.zeros((len(model.classes), len(self.idf)))
        self.weight_sums[class_indices, feature_ids] = n_uses * idf[feature_ids]
        self._columns: dict[float, Column] = {}

    def add_scores(self, df: DataFrame, smoothings: Mapping[str, float]) -> DataFrame:
        for smoothing in set(smoothings.values()).difference(self._columns):
            self._columns[smoothing] = self._scores(smoothing)
        scores = {
            name: self._columns[smoothing] for name, smoothing in smoothings.items()
        }
        return (
            self.model.features.with_bag(df)
            .withColumns(scores)
            .drop("features", "counts")
        )

    def _scores(self, smoothing: float) -> Column:
        model = self.model
        totals = np.array([math.fsum(row[row > 0]) for row in self.weight_sums])
        smoothed_totals = totals[:, None] + smoothing * model.n_features
        per_occurrence = self.idf * np.log(
            (self.weight_sums + smoothing) / smoothed_totals
        )
        # Broadcast a plain tuple so that executors can deserialize it without this package.
        broadcast_matrix = model.counts.sparkSession.sparkContext.broadcast(
            (self.known_features, per_occurrence, np.array(model.log_priors(smoothing)))
        )

        @F.arrow_udf(ArrayType(DoubleType()))
        def class_scores(features: pa.Array, counts: pa.Array) -> pa.Array:
            return _ScoreMatrix(*broadcast_matrix.value).score(features, counts)

        return class_scores("features", "counts")


class _JoinScorer:
    """Scores texts via joins. Both right sides are materialized so AQE can split skewed keys."""

    def __init__(self, model: TopicModel):
        self.model = model
        weights_by_class = F.map_from_entries(
            F.collect_list(F.struct("category", "weight_sum"))
        )
        self.table = materialize(
            model.weights()
            .groupBy("feature")
            .agg(F.max("idf").alias("idf"), weights_by_class.alias("weight_sums"))
        )

    def add_scores(self, df: DataFrame, smoothings: Mapping[str, float]) -> DataFrame:
        df = df.drop(*smoothings)
        if df.isStreaming:
            return self._add_to_stream(df, smoothings)
        keyed_df = df.withColumn("text_id", _text_id())
        features_df = self.model.features.with_bag(
            keyed_df.select("text_id", "text").distinct()
        )
        feature_counts = F.inline_outer(F.arrays_zip("features", "counts")).alias(
            "feature", "n_terms"
        )
        sums = (
            F.array(*map(F.sum, self._shares(s))).alias(name)
            for name, s in smoothings.items()
        )
        scores = (
            self._joined(features_df.select("text_id", feature_counts))
            .groupBy("text_id")
            .agg(*sums)
        )
        scores = materialize(self._with_priors(scores, smoothings))
        return keyed_df.join(scores.hint("merge"), "text_id").drop("text_id")

    def _add_to_stream(
        self, df: DataFrame, smoothings: Mapping[str, float]
    ) -> DataFrame:
        """Score a stream, summing each group in Arrow to avoid a stateful aggregation.

        Each input row is carried in an extra null-feature record alongside its term records. The
        grouping key hashes all input columns to avoid skew when many rows share the same text.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        group_key = F.pmod(
            F.xxhash64(F.to_json("row")), _GROUPS_PER_PARTITION * n_partitions
        )
        keyed_df = df.select(
            F.struct("*").alias("row"), "text", _text_id().alias("text_id")
        )
        features_df = self.model.features.with_bag(
            keyed_df.withColumn("group", group_key)
        )
        padded = F.arrays_zip("features", F.array_append("counts", 0.0))
        terms_df = features_df.select(
            "group", "text_id", "row", F.inline(padded).alias("feature", "n_terms")
        )
        terms_df = terms_df.withColumn(
            "row", F.when(F.col("feature").isNull(), F.col("row"))
        )

        term_scores = (
            F.array(*self._shares(s)).alias(name) for name, s in smoothings.items()
        )
        terms_df = self._joined(terms_df).select(
            "group", "text_id", "row", *term_scores
        )
        schema = terms_df.select("row", *smoothings).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)
        sums_df = terms_df.groupBy("group").applyInArrow(
            lambda t: _sum_per_row(t).cast(arrow_schema), schema
        )
        return self._with_priors(sums_df.select("row.*", *smoothings), smoothings)

    def _joined(self, terms_df: DataFrame) -> DataFrame:
        return terms_df.join(self.table.hint("merge"), "feature", "left")

    def _shares(self, smoothing: float) -> list[Column]:
        """Return the contribution of one (text, feature) row to each class's score."""
        model = self.model
        tf_idf = F.coalesce("n_terms", F.lit(0)) * F.coalesce(
            "idf", F.lit(model.unseen_idf)
        )
        term_scores = []
        for class_name, total in zip(model.classes, model.total_weights):
            weight_sum = F.coalesce(F.col("weight_sums")[class_name], F.lit(0))
            likelihood = (weight_sum + smoothing) / (
                total + smoothing * model.n_features
            )
            term_scores.append(tf_idf * F.ln(likelihood))
        return term_scores

    def _with_priors(
        self, sums_df: DataFrame, smoothings: Mapping[str, float]
    ) -> DataFrame:
        def add_priors(name: str, smoothing: float) -> Column:
            priors = F.lit(self.model.log_priors(smoothing))
            return F.zip_with(priors, name, lambda prior, total: prior + total)

        return sums_df.withColumns(
            {name: add_priors(name, s) for name, s in smoothings.items()}
        )


def _text_id() -> Column:
    return F.sha2(F.concat_ws("", "text"), 256)


def _sum_per_row(table: pa.Table) -> pa.Table:
    """Sum term scores per input row, correcting for terms duplicated by rows with the same text."""
    text_ids, _ = pd.factorize(table["text_id"].to_numpy())
    is_input_row = table["row"].is_valid().to_numpy()
    rows_per_text = np.bincount(text_ids[is_input_row])
    result = {"row": table["row"].filter(is_input_row)}
    for name in table.drop_columns(["group", "text_id", "row"]).column_names:
        term_scores = (
            table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        sums = np.zeros((len(rows_per_text), term_scores.shape[1]))
        np.add.at(sums, text_ids, term_scores)
        result[name] = list((sums / rows_per_text[:, None])[text_ids[is_input_row]])
    return pa.table(result)
