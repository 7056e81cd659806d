"""The results of ``dateline.plans.models`` in DuckDB SQL, straight from the textbook formulas."""

from dateline.plans.corpus_sql import SPLIT_TEXTS, term_occurrences, with_bucket
from dateline.plans.shared_sql import DATED_ARTICLES

_TRAIN = "(FROM split WHERE side = 'train')"
_HELD_OUT = "(FROM split WHERE side = 'test')"


def with_model(
    to_score: str = _HELD_OUT,
    train: str = _TRAIN,
    smoothing: float = 1.0,
    hashed: bool = True,
) -> str:
    """Build CTEs that fit on ``train`` and expose ``to_score`` predictions as ``classified``."""
    alpha = f"{smoothing}::DOUBLE"
    features_sql = (
        with_bucket("uses") if hashed else "(SELECT *, term AS bucket FROM uses)"
    )
    n_buckets = "250000" if hashed else "(SELECT greatest(count(*), 1) FROM doc_freqs)"
    return f"""
WITH split AS MATERIALIZED {SPLIT_TEXTS},
train AS MATERIALIZED {train},
to_score AS MATERIALIZED {to_score},
docs AS (SELECT text AS doc, text FROM (SELECT text FROM train UNION SELECT text FROM to_score)),
uses AS MATERIALIZED {term_occurrences("docs")},
bags AS MATERIALIZED (SELECT doc AS text, bucket, count(*) AS n_terms FROM {features_sql} GROUP BY ALL),
doc_freqs AS (SELECT bucket, count(*) AS doc_freq FROM train JOIN bags USING (text) GROUP BY ALL),
weights AS MATERIALIZED (
    SELECT text, bucket, n_terms, coalesce(doc_freq, 0) AS doc_freq,
           n_terms * ln(((SELECT count(*) FROM train) + 1) / (coalesce(doc_freq, 0) + 1)) AS weight
    FROM bags {"LEFT" if hashed else "INNER"} JOIN doc_freqs USING (bucket)),
sums AS MATERIALIZED (
    SELECT category, bucket, doc_freq, sum(n_terms)::BIGINT AS n_uses, fsum(weight) AS weight_sum
    FROM train JOIN weights USING (text) GROUP BY ALL),
classes AS MATERIALIZED (
    SELECT category, size, coalesce(total, 0) + {alpha} * {n_buckets} AS mass,
           ln((size + {alpha}) / sum(size + {alpha}) OVER ()) AS log_prior
    FROM (SELECT category, count(*) AS size FROM train GROUP BY ALL)
    LEFT JOIN (SELECT category, fsum(weight_sum) AS total FROM sums GROUP BY ALL) USING (category)),
scores AS (
    SELECT text, category, size, any_value(log_prior)
           + coalesce(fsum(weight * ln((coalesce(weight_sum, 0) + {alpha}) / mass)), 0) AS score
    FROM (SELECT text, unnest((SELECT list(classes) FROM classes), recursive := true)
          FROM (SELECT DISTINCT text FROM to_score))
    LEFT JOIN weights USING (text) LEFT JOIN sums USING (category, bucket)
    GROUP BY text, category, size),
choices AS (
    SELECT text, list(category ORDER BY round(score, 9) DESC, size DESC, category) AS ranking,
           max(score) AS score, 1 / fsum(exp(score - best)) AS confidence
    FROM (SELECT *, max(score) OVER (PARTITION BY text) AS best FROM scores) GROUP BY text),
classified AS MATERIALIZED (
    SELECT *, ranking[1] AS predicted, ranking[2] AS runner_up
    FROM to_score JOIN choices USING (text))"""


TFIDF_WEIGHTS = f"""{with_model()}
SELECT corpus, record_id, bucket, doc_freq, weight FROM split JOIN weights USING (text)"""

FIT_NAIVE_BAYES = f"""{with_model()}
SELECT category, bucket, weight_sum, ln((weight_sum + 1) / mass) AS log_likelihood,
       ln(1 / mass) AS log_unseen, log_prior
FROM sums JOIN classes USING (category)"""

TRAIN_TOPIC_MODEL = f"""{with_model()}
SELECT corpus, record_id, category, predicted FROM classified"""

VOCABULARY_TOPIC_MODEL = f"""{with_model(hashed=False)}
SELECT corpus, record_id, category, predicted FROM classified"""

HOLDOUT_ACCURACY = f"""{with_model()}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(*) FILTER (predicted = category) AS n_correct,
       avg((predicted = category)::INT) AS accuracy,
       avg((category = (SELECT first(category ORDER BY size DESC, category) FROM classes))::INT)
           AS baseline_accuracy
FROM classified"""

CONFUSION_MATRIX = f"""{with_model()}
SELECT category, predicted, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM classified GROUP BY category, predicted"""

CLASS_PRECISION_RECALL = f"""{with_model()}
SELECT *, n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM (SELECT name AS category,
             (SELECT count(*) FROM classified c WHERE c.category = name) AS n_true,
             (SELECT count(*) FROM classified c WHERE c.predicted = name) AS n_predicted,
             (SELECT count(*) FROM classified c WHERE c.category = name AND c.predicted = name)
                 AS n_correct
      FROM (SELECT DISTINCT category AS name FROM split))"""

ACCURACY_BY_CONFIDENCE = f"""{with_model()}
SELECT min_confidence, count(*) FILTER (confidence >= min_confidence) AS n_kept,
       avg((confidence >= min_confidence)::INT) AS kept_share,
       avg((predicted = category)::INT) FILTER (confidence >= min_confidence) AS accuracy
FROM (SELECT *, unnest([0, 0.6, 0.9, 0.99, 0.9999, 0.999999]::DOUBLE[]) AS min_confidence
      FROM classified)
GROUP BY min_confidence"""


def _fold_accuracy(smoothing: float, fold: int) -> str:
    in_fold = f"(record_id % 3 + 3) % 3 = {fold}"
    validation, train = (
        f"(FROM {_TRAIN} WHERE {cond})" for cond in (in_fold, f"NOT {in_fold}")
    )
    return f"""({with_model(validation, train, smoothing)}
SELECT {smoothing}::DOUBLE AS smoothing, {fold} AS fold, count(*) AS n_rows,
       count(*) FILTER (predicted = category) AS n_correct,
       avg((predicted = category)::INT) AS accuracy
FROM classified)"""


CROSS_VALIDATE_SMOOTHING = " UNION ALL ".join(
    _fold_accuracy(smoothing, fold)
    for smoothing in (0.01, 0.1, 1.0)
    for fold in range(3)
)

TELLING_TERMS_PER_CLASS = f"""{with_model(hashed=False)}
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY round(weight_sum, 6) DESC, bucket))::INT
           AS rank,
       bucket AS term, n_uses, doc_freq, weight_sum AS weight
FROM sums QUALIFY rank <= 20"""

UNSEEN_TERM_RATE = f"""
WITH split AS {SPLIT_TEXTS},
articles AS (SELECT article_id, publish_day, title || ' ' || description AS text
             FROM {DATED_ARTICLES}),
uses AS (SELECT article_id, term IN (SELECT term FROM {term_occurrences(_TRAIN)}) AS known
         FROM {term_occurrences("articles")})
SELECT publish_day, count(DISTINCT article_id) AS n_articles, count(known) AS n_terms,
       count(*) FILTER (NOT known) AS n_unseen, avg((NOT known)::INT) AS unseen_share,
       n_articles - count(DISTINCT article_id) FILTER (known) AS n_without_known
FROM articles LEFT JOIN uses USING (article_id) GROUP BY publish_day"""
