"""Hand-computed model query results on synthetic data: three training and three holdout texts."""

import hashlib
from datetime import date
from functools import partial
from math import log

import pytest

from dateline.plans import articles, corpus, models
from tests.support.ahead import running_ahead
from tests.support.compare import assert_column_values
from tests.support.tables import article, at, payload, write_table

HOLDOUT_IDS = [
    n for n in range(99) if hashlib.md5(b"202:%d" % n).hexdigest()[:4] >= "d99a"
]
X, Y, Z = HOLDOUT_IDS[:3]
A, B, C = (
    next(n for n in range(fold, 99, 3) if n not in HOLDOUT_IDS) for fold in range(3)
)

RECORDS = [
    (A, "BUSINESS", "Market, the market!"),
    (B, "BUSINESS", "market"),
    (C, "SPORTS", "goal"),
    (X, "BUSINESS", "market"),
    (Y, "SPORTS", ""),
    (Z, "CRIME", "goal goal"),
]
TABLES = {
    "labelled_news": [
        (n, "", text, category, None, "", "") for n, category, text in RECORDS
    ],
    "war_news": [],
    "stop_words": [("The",)],
    "indexed_articles": [
        article(1, title="Market crash", description="the"),
        article(2, title=" ", description=" "),
    ],
    "article_messages": [(1, at("2024-01-01"), payload(text=" "))],
    "corpus_files": [
        ("a.json", '{"category": 1.50, "Headline": "x"}\r\n\n{"cut'),
        ("b.JSON", "{}"),
    ],
}

# The IDF weight of each term and the likelihood denominator of each class.
MARKET, GOAL = log(4 / 3), log(4 / 2)
BUSINESS_MASS = 3 * MARKET + 250_000
SPORTS_MASS = GOAL + 250_000
PREDICTIONS = "record_id predicted", [(X, "BUSINESS"), (Y, "BUSINESS"), (Z, "SPORTS")]

EXPECTED = {
    corpus.read_labelled_files: (None, [("a.json", "1.50", None, None)]),
    corpus.index_classes: (
        None,
        [("BUSINESS", 0, 3, 3), ("SPORTS", 1, 2, 3), ("CRIME", 2, 1, 3)],
    ),
    corpus.split_training_set: (
        "record_id side",
        [*((n, "train") for n in (A, B, C)), *((n, "test") for n in (X, Y, Z))],
    ),
    corpus.tokenize_training_text: (
        "terms",
        [
            (["market"] * 2,),
            (["market"],),
            (["goal"],),
            (["market"],),
            ([],),
            (["goal"] * 2,),
        ],
    ),
    corpus.hashed_term_counts: (
        "record_id n_terms",
        [(A, 2), (B, 1), (C, 1), (X, 1), (Z, 2)],
    ),
    models.tfidf_weights: (
        "record_id doc_freq weight",
        [
            (A, 2, 2 * MARKET),
            (B, 2, MARKET),
            (C, 1, GOAL),
            (X, 2, MARKET),
            (Z, 1, 2 * GOAL),
        ],
    ),
    models.fit_naive_bayes: (
        "category log_likelihood log_unseen log_prior",
        [
            (
                "BUSINESS",
                log((3 * MARKET + 1) / BUSINESS_MASS),
                -log(BUSINESS_MASS),
                log(3 / 5),
            ),
            ("SPORTS", log((GOAL + 1) / SPORTS_MASS), -log(SPORTS_MASS), log(2 / 5)),
        ],
    ),
    models.train_topic_model: PREDICTIONS,
    models.vocabulary_topic_model: PREDICTIONS,
    models.holdout_accuracy: (None, [(3, 3, 1, 1 / 3, 1 / 3)]),
    models.confusion_matrix: (
        None,
        [
            ("BUSINESS", "BUSINESS", 1, 1.0),
            ("SPORTS", "BUSINESS", 1, 1.0),
            ("CRIME", "SPORTS", 1, 1.0),
        ],
    ),
    models.class_precision_recall: (
        None,
        [
            ("BUSINESS", 1, 2, 1, 0.5, 1.0, 2 / 3),
            ("SPORTS", 1, 1, 0, 0.0, 0.0, 0.0),
            ("CRIME", 1, 0, 0, None, 0.0, 0.0),
        ],
    ),
    # The holdout predictions have confidences 0.64, 0.60 and 0.58; only the first is correct.
    partial(models.accuracy_by_confidence, thresholds=(0.59, 0.62, 0.9)): (
        None,
        [(0.59, 2, 2 / 3, 0.5), (0.62, 1, 1 / 3, 1.0), (0.9, 0, 0.0, None)],
    ),
    models.cross_validate_smoothing: (
        "smoothing fold n_rows n_correct",
        [
            (alpha, fold, 1, int(fold < 2))
            for alpha in (0.01, 0.1, 1.0)
            for fold in range(3)
        ],
    ),
    models.telling_terms_per_class: (
        None,
        [
            ("BUSINESS", 1, "market", 3, 2, 3 * MARKET),
            ("SPORTS", 1, "goal", 1, 1, GOAL),
        ],
    ),
    models.unseen_term_rate: (None, [(date(2024, 1, 1), 2, 2, 1, 0.5, 1)]),
    articles.prediction_confidence: (
        None,
        [(1, "BUSINESS", "SPORTS", log(3 / 5), 3 / 5)],
    ),
}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("models_by_hand")
    for table_name, table_rows in TABLES.items():
        write_table(input_dir, table_name, table_rows)
    with running_ahead(spark, str(input_dir), EXPECTED) as get_query_rows:
        yield get_query_rows


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_results(rows, query):
    assert_column_values(rows(query), *EXPECTED[query])
