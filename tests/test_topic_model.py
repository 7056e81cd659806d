"""Tests for topic model scoring, broadcast and join strategies, and persistence."""

import json
import logging
import math

import pytest
from pyspark.ml import Pipeline, classification, feature
from pyspark.sql import functions as F

from dateline.jobs import training
from dateline.models import evaluation
from dateline.models.features import NUM_BUCKETS, TextFeatures
from dateline.models.logistic import LogisticTopicModel
from dateline.models.naive_bayes import TopicModel
from dateline.models.scoring import Classifier
from dateline.models.store import ModelNotFoundError
from dateline.operators import corpus
from dateline.plans import dashboards, models
from dateline.plans.corpus import map_categories, read_labelled_files
from dateline.plans.inputs import build_text_features, load_training_set
from dateline.sources import corpora
from dateline.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_rows

HASHED_FEATURES = TextFeatures(("the",))
TEXTS = [
    ("SPORTS", "goal match goal"),
    ("SPORTS", "the match team"),
    ("SPORTS", "team goal"),
    ("POLITICS", "vote senate"),
    ("POLITICS", "the vote team"),
    ("WAR", "troops border"),
]
WITH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 30, -1], ids=["broadcast", "join"]
)


def labelled(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "category string, text string")


def texts(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def get_predictions_by_text(classifier, df):
    return {
        row["text"]: row
        for row in collect_rows(classifier.classify_with_confidence(df))
    }


@WITH_JOIN_STRATEGIES
def test_scores_match_worked_example(spark, broadcast_bytes):
    expected = {
        "Goal goal": ("SPORTS", "POLITICS", -19.730373),
        "the vote": ("POLITICS", "SPORTS", -10.789990),
        "troops border": ("WAR", "SPORTS", -30.610945),
        "BORDER, troops": ("WAR", "SPORTS", -30.610945),
        "zebra": ("SPORTS", "POLITICS", -24.997110),
        " ": ("SPORTS", "POLITICS", math.log(4 / 9)),
        None: ("SPORTS", "POLITICS", math.log(4 / 9)),
    }
    classifier = Classifier(
        TopicModel.fit(labelled(spark), HASHED_FEATURES), broadcast_bytes
    )
    predictions = get_predictions_by_text(classifier, texts(spark, *expected))
    for text, (category, runner_up, score) in expected.items():
        assert (predictions[text]["category"], predictions[text]["runner_up"]) == (
            category,
            runner_up,
        )
        assert predictions[text]["score"] == pytest.approx(score, abs=1e-6)
    assert predictions[" "]["confidence"] == pytest.approx(4 / 9)


def test_scores_match_mllib(spark, sample):
    tables = Tables(spark, sample)
    features = build_text_features(tables)
    train_df, test_df = corpus.split(load_training_set(tables))
    stages = [
        feature.StringIndexer(
            inputCol="category", outputCol="label", handleInvalid="skip"
        ),
        feature.IDF(inputCol="vector", outputCol="features"),
        classification.NaiveBayes(),
    ]
    mllib_model = Pipeline(stages=stages).fit(features.with_vector(train_df))
    predictions = get_predictions_by_text(
        Classifier(TopicModel.fit(train_df, features)), test_df.select("text")
    )
    for row in mllib_model.transform(features.with_vector(test_df)).collect():
        assert (
            predictions[row.text]["category"]
            == mllib_model.stages[0].labels[int(row.prediction)]
        )
        assert predictions[row.text]["score"] == pytest.approx(
            max(row.rawPrediction), rel=1e-9
        )
        assert predictions[row.text]["confidence"] == pytest.approx(
            max(row.probability), rel=1e-6
        )


@pytest.mark.parametrize("num_buckets", [NUM_BUCKETS, None])
def test_join_scoring_matches_broadcast_scoring(spark, data_dir, num_buckets):
    tables = Tables(spark, data_dir)
    train_df, test_df = corpus.split(load_training_set(tables))
    model = TopicModel.fit(train_df, build_text_features(tables, num_buckets))
    assert_same_rows(
        Classifier(model, max_broadcast_bytes=0).classify_with_confidence(test_df),
        Classifier(model).classify_with_confidence(test_df),
    )


@WITH_JOIN_STRATEGIES
def test_breaks_ties_by_ascending_class_name(spark, broadcast_bytes):
    rows = [("b", "one two three"), ("B", "four five six"), ("a", "seven eight nine")]
    classifier = Classifier(
        TopicModel.fit(labelled(spark, rows), HASHED_FEATURES), broadcast_bytes
    )
    tied_text = "one two three seven eight nine"
    predictions = get_predictions_by_text(
        classifier, texts(spark, "", "zebra", tied_text)
    )
    ranking = {
        text: (row["category"], row["runner_up"]) for text, row in predictions.items()
    }
    assert ranking == {"": ("B", "a"), "zebra": ("B", "a"), tied_text: ("a", "b")}


@WITH_JOIN_STRATEGIES
@pytest.mark.parametrize("num_buckets", [NUM_BUCKETS, None])
def test_handles_single_class_with_empty_vocabulary(
    spark, broadcast_bytes, num_buckets
):
    model = TopicModel.fit(
        labelled(spark, [("A", "the")]), TextFeatures(("the",), num_buckets)
    )
    row = get_predictions_by_text(
        Classifier(model, broadcast_bytes), texts(spark, "goal")
    )["goal"]
    assert (row["category"], row["runner_up"], row["confidence"]) == ("A", None, 1.0)


def test_likelihoods_sum_to_one_per_class(spark):
    parameters_df = TopicModel.fit(labelled(spark), HASHED_FEATURES).parameters()
    unseen_mass = (NUM_BUCKETS - F.count("*")) * F.exp(F.first("log_unseen"))
    totals_df = parameters_df.groupBy("category").agg(
        F.sum(F.exp("log_likelihood")) + unseen_mass
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1, 1])


def test_cross_validation_reports_empty_folds(spark):
    labelled_df = labelled(spark).withColumn("record_id", F.lit(-3))
    result = collect_rows(
        evaluation.cross_validate(labelled_df, HASHED_FEATURES, [1.0]).orderBy("fold")
    )
    assert [(row["n_rows"], row["accuracy"]) for row in result] == [
        (6, 0.0),
        (0, None),
        (0, None),
    ]


@pytest.mark.parametrize("num_buckets", [NUM_BUCKETS, None])
def test_save_replaces_model_without_affecting_loaded_version(
    spark, tmp_path, num_buckets
):
    features = TextFeatures(("the",), num_buckets)
    input_df = texts(spark, "the vote", "zebra goal")
    original = TopicModel.fit(labelled(spark), features, smoothing=0.5)
    TopicModel.fit_and_save(labelled(spark), features, tmp_path, smoothing=0.5)
    reloaded = TopicModel.load(spark, tmp_path)
    TopicModel.fit_and_save(labelled(spark, [("NEW", "x")]), features, tmp_path)

    assert TopicModel.load(spark, tmp_path).classes == ["NEW"]
    assert get_predictions_by_text(
        Classifier(reloaded), input_df
    ) == get_predictions_by_text(Classifier(original), input_df)


def test_empty_corpus_or_model_directory_raises(spark, tmp_path):
    empty_df = labelled(spark, []).withColumn("record_id", F.lit(1))
    with pytest.raises(ValueError, match="no texts"):
        training.train(empty_df, HASHED_FEATURES, tmp_path)
    with pytest.raises(ModelNotFoundError, match="Train one first"):
        TopicModel.load(spark, tmp_path)


def test_challenger_reloads_and_cannot_overwrite_serving_model(spark, tmp_path):
    challenger = LogisticTopicModel.fit(labelled(spark), ("the",))
    challenger.save(spark, tmp_path / "challenger")
    input_df = texts(spark, "senate vote", "")
    reloaded = LogisticTopicModel.load(spark, tmp_path / "challenger")
    assert_same_rows(reloaded.classify(input_df), challenger.classify(input_df))
    assert (
        reloaded.classify(input_df).filter("text != ''").first().predicted == "POLITICS"
    )

    TopicModel.fit_and_save(labelled(spark), HASHED_FEATURES, tmp_path / "serving")
    with pytest.raises(ValueError, match="holds a naive_bayes model"):
        challenger.save(spark, tmp_path / "serving")


def test_challenger_handles_single_class(spark):
    challenger = LogisticTopicModel.fit(labelled(spark, TEXTS[:3]), ())
    row = challenger.classify(texts(spark, "vote")).first()
    assert (row.predicted, row.confidence) == ("SPORTS", 1.0)


def test_training_from_json_lines_and_csv_reports_classes_and_accuracy(
    spark, tmp_path, caplog
):
    # Both corpora are synthetic, including the truncated line in the JSON file.
    records = [
        {
            "category": category,
            "headline": f"{text} {category}{n}",
            "short_description": None,
        }
        for n in range(20)
        for category, text in [*TEXTS[:5], ("TRAVEL", "excluded")]
    ]
    (tmp_path / "news.json").write_text("\n".join([*map(json.dumps, records), "{cut"]))
    war_lines = (f'{n},"Troops, ""n{n}""\nadvance",border\n' for n in range(20))
    (tmp_path / "war.csv").write_text("".join([",Headlines,Summary\n", *war_lines]))
    corpus_df = corpus.combine_training_corpora(
        corpora.read_labelled_corpus(
            spark, f"{tmp_path}/news.json", f"{tmp_path}/aside"
        ),
        corpora.read_war_corpus(spark, f"{tmp_path}/war.csv"),
    )
    class_sizes = dict(corpus_df.groupBy("category").count().collect())
    assert class_sizes == {"SPORTS": 60, "POLITICS": 40, "WAR": 20}
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside").select("file_name", "line")
    assert quarantined_df.collect() == [("news.json", "{cut")]

    with caplog.at_level(logging.INFO, "dateline"):
        predictions = training.train_and_evaluate(
            corpus_df, HASHED_FEATURES, f"{tmp_path}/model"
        ).collect()
    assert predictions and all(row.predicted == row.category for row in predictions)
    assert "Saved 3 classes" in caplog.text and "'accuracy': 1.0" in caplog.text


def test_retraining_replaces_model_without_double_counting_files(
    spark, awkward, tmp_path
):
    for _ in range(2):
        models.retrain_with_new_files(spark, awkward, output_dir=tmp_path)
        assert (
            TopicModel.load(spark, tmp_path / "models/topic").class_sizes["SCIENCE"]
            == 2
        )


def test_malformed_lines_are_quarantined_with_file_name(spark, awkward, tmp_path):
    read_labelled_files(spark, awkward, output_dir=tmp_path)
    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/quarantine/corpus_lines"
    ).collect()
    assert [row.file_name for row in quarantined_rows] == ["a.json"] * 4
    assert '"x"' in {row.line for row in quarantined_rows}


def test_label_rules_can_be_overridden(spark, awkward):
    rules = corpus.LabelRules(excluded=["POLITICS"], merged=[("GREEN", "NATURE")])
    category_map = dict(
        map_categories(spark, awkward, rules=rules).drop("n_records").collect()
    )
    assert (category_map["POLITICS"], category_map["EVERGREEN"]) == (None, "NATURE")
    assert category_map["TRAVEL & STYLE"] == "TRAVELSTYLE"


def test_training_converges_or_logs_non_convergence(spark, sample, caplog):
    assert LogisticTopicModel.fit(labelled(spark), ("the",)).converged
    assert "not converged" not in caplog.text
    assert not LogisticTopicModel.fit(
        labelled(spark), ("the",), max_iterations=2
    ).converged
    dashboards.discover_subtopics(spark, sample, max_passes=1)
    assert "regression has not converged" in caplog.text
    assert "themes have not converged" in caplog.text
