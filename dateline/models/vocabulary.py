"""Training vocabulary statistics: TF-IDF weights and out-of-vocabulary rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.functions.text import terms
from dateline.models.features import NUM_BUCKETS, TextFeatures
from dateline.models.naive_bayes import TopicModel, inverse_document_frequency
from dateline.operators.articles import with_valid_publish_time, with_text
from dateline.operators.joins import broadcast_if_small, fits_broadcast
from dateline.operators.ranking import grand_total, top_per_group
from dateline.runtime import materialize

# At most a million terms can each account for a millionth of all occurrences. With their length
# capped, they are small enough to broadcast.
MAX_COMMON_TERMS = 1_000_000
_MAX_COMMON_LENGTH = 32

_ARTICLE = ("publish_day", "article_id")
_RANKING_DECIMALS = 6


def tfidf_weights(model: TopicModel, texts: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each text's features with their training ``doc_freq`` and TF-IDF ``weight``."""
    doc_freqs = model.counts.dropna(subset="feature").groupBy("feature")
    doc_freqs = doc_freqs.agg(F.sum("n_docs").alias("doc_freq"))
    has_few_features = model.features.hashed and model.n_features <= NUM_BUCKETS
    lookup = (
        F.broadcast(doc_freqs) if has_few_features else broadcast_if_small(doc_freqs)
    )
    idf = inverse_document_frequency(F.lit(model.n_texts), F.col("doc_freq"))
    return (
        model.features.explode(texts, *keep_columns)
        .join(lookup, "feature", "left")
        .fillna({"doc_freq": 0})
        .select(
            *keep_columns,
            "feature",
            "doc_freq",
            (F.col("n_terms") * idf).alias("weight"),
        )
    )


def top_terms_per_class(
    train: DataFrame, stop_words: tuple[str, ...], k: int
) -> DataFrame:
    """Return the top ``k`` terms by total TF-IDF weight in each class's training texts."""
    model = TopicModel.fit(train, TextFeatures(stop_words, num_buckets=None))
    weights = model.weights().withColumnsRenamed(
        {"feature": "term", "weight_sum": "weight"}
    )
    order_by = [F.round("weight", _RANKING_DECIMALS).desc(), "term"]
    top_terms = top_per_group(weights, ["category"], order_by, k)
    return top_terms.select("category", "rank", "term", "n_uses", "doc_freq", "weight")


def unseen_term_rate(
    articles: DataFrame, train: DataFrame, stop_words: tuple[str, ...]
) -> DataFrame:
    """Return daily out-of-vocabulary counts and rates, and counts of articles with no known term."""
    text_terms = terms("text", stop_words)
    train_terms = train.select(F.explode(text_terms).alias("known"))
    vocabulary = materialize(
        train_terms.groupBy("known").agg(F.count("*").alias("n_uses"))
    )
    occurrences = with_text(with_valid_publish_time(articles)).select(
        *_ARTICLE, F.explode_outer(text_terms).alias("term")
    )
    if fits_broadcast(vocabulary):
        per_article = _count_known_terms(occurrences, vocabulary)
    else:
        per_article = _count_known_terms_skew_aware(occurrences, vocabulary)

    n_unseen = F.sum(F.col("n_terms") - F.col("n_known"))
    return per_article.groupBy("publish_day").agg(
        F.count("*").alias("n_articles"),
        F.sum("n_terms").alias("n_terms"),
        n_unseen.alias("n_unseen"),
        F.try_divide(n_unseen, F.sum("n_terms")).alias("unseen_share"),
        F.count_if(F.col("n_known") == 0).alias("n_without_known"),
    )


def _count_known_terms(
    occurrences: DataFrame, small_vocabulary: DataFrame, *extra_group_keys: Column
) -> DataFrame:
    return (
        occurrences.join(
            F.broadcast(small_vocabulary), F.col("term") == F.col("known"), "left"
        )
        .groupBy(*_ARTICLE, *extra_group_keys)
        .agg(F.count("term").alias("n_terms"), F.count("known").alias("n_known"))
    )


def _count_known_terms_skew_aware(
    occurrences: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count known terms with a broadcast join for common terms and a sort-merge join for the rest.

    The broadcast join covers most occurrences. If an out-of-vocabulary term is a hot key, adaptive
    query execution splits its skewed partition in the second join.
    """
    is_common = F.col("n_uses") >= grand_total(vocabulary, "n_uses") / MAX_COMMON_TERMS
    common_terms = vocabulary.filter(
        is_common & (F.length("known") <= _MAX_COMMON_LENGTH)
    )
    # Already matched terms share a placeholder join key that is unique per article and never a term.
    placeholder_key = F.concat(F.lit("#"), "article_id")
    join_key = F.coalesce(
        F.when(F.col("known").isNull(), F.col("term")), placeholder_key
    )
    n_known = F.when(F.col("known").isNotNull(), F.col("n_terms")).otherwise(
        F.col("n_known")
    )
    return (
        _count_known_terms(occurrences, common_terms, join_key.alias("open_term"))
        .join(vocabulary.hint("merge"), F.col("open_term") == F.col("known"), "left")
        .groupBy(*_ARTICLE)
        .agg(F.sum("n_terms").alias("n_terms"), F.sum(n_known).alias("n_known"))
    )
