"""Score document quality with a small, interpretable rule ensemble using only text statistics."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.llm.batches import (
    make_batch_udf,
    make_struct_array,
    temp_column_name,
    valid_text_bytes,
)
from dateline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from dateline.llm.statistics import REPETITION_COUNTS, STYLE_COUNTS, TextCounts
from dateline.llm.texts import Texts

# Maps each feature name to its (numerator, denominator) counts.
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    seed: int = 0,
    **options,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels``, which has ``doc_id`` and a ``quality`` of 0 or 1.

    Trains on the statistics of at most ``max_examples`` labelled rows, sampled by a hash of their
    IDs. ``options`` are passed to ``fit_rule_ensemble``. Null labels and labels without a matching
    document are ignored. Duplicate labels count once, and conflicting labels both count. With no
    training examples, the model predicts 0.5.
    """
    labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    labels = labels.join(documents.select("doc_id").distinct(), "doc_id")
    labels = labels.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    )
    # Prefilter to keep the sort small: otherwise every partition would send its own top-k rows.
    candidates = labels.filter(F.col("draw") * labels.count() <= 2 * max_examples)
    sampled_labels = candidates.orderBy("draw", "doc_id", "quality").limit(max_examples)

    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = _with_counts(examples, "counts")
    features = _build_feature_columns(F.col("counts"))
    examples = examples.withColumns(features).select("draw", "quality", *features)
    table = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    feature_values = {name: table[name].to_numpy() for name in features}
    return fit_rule_ensemble(
        feature_values, table["quality"].to_numpy(), seed=seed, **options
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Null or empty texts are scored with all features set to 0. Identical texts get the same score.
    """
    counts_col = temp_column_name()
    score = model.probability(_build_feature_columns(F.col(counts_col)))
    scored = (
        _with_counts(documents, counts_col).withColumn("score", score).drop(counts_col)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _with_counts(documents: DataFrame, output_col: str) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in (*REPETITION_COUNTS, *STYLE_COUNTS))
    return documents.withColumn(
        output_col, make_batch_udf(_compute_text_counts, schema)(valid_text_bytes())
    )


def _compute_text_counts(column: pa.Array) -> pa.StructArray:
    counts = TextCounts(Texts.of(column))
    return make_struct_array(**counts.repetition(), **counts.style())


def _build_feature_columns(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }
    return {"words": counts["n_words"].cast("double"), **ratios}
