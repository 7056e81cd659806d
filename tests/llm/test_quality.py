"""Test the quality rules and the rule ensemble. The low-quality texts built here are synthetic."""

import base64
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from dateline.llm import queries
from dateline.llm.quality_classifier import fit_quality_model, score_quality
from dateline.llm.quality_rules import CompressionBands, apply_quality_rules
from dateline.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from dateline.llm.statistics import TextCounts
from dateline.llm.texts import Texts
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    odd_rows,
    random_text,
    read_document_rows,
)
from tests.support.compare import assert_same_rows, collect_rows

TEXT_FRAGMENTS = ["a", "b", " ", "\n", "\r", "é|", "\xa0", "a b a b a b a b ", "\n a"]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_repetition_counts_match_reference(texts):
    counts = TextCounts(Texts.of(pa.array(texts, pa.string()))).repetition()
    assert pa.table(counts).to_pylist() == list(map(plain.base_statistics, texts))


def test_style_counts_match_known_values():
    counts = TextCounts(Texts.of(pa.array(["go", "go go GO,\n1234 go!", ""]))).style()
    assert {name: values.tolist() for name, values in counts.items()} == {
        "n_lines": [1, 2, 0],
        "n_distinct_words": [1, 4, 0],
        "n_short_words": [1, 4, 0],
        "n_doubled_words": [0, 1, 0],
        "n_capitals": [0, 2, 0],
        "n_digits": [0, 4, 0],
        "n_punctuation": [0, 2, 0],
    }


def test_counts_and_base_rules_match_reference_on_edge_cases(spark):
    expected = [
        {"doc_id": doc_id, **plain.base_statistics(text)} for doc_id, text in odd_rows()
    ]
    for row in expected:
        n_words = row["n_words"]
        row["base_failed"] = n_words < 20 or 100 * row["n_repeat_words"] > 30 * n_words
    assert_same_rows(
        apply_quality_rules(create_documents_df(spark, odd_rows())).select(
            *expected[0]
        ),
        expected,
    )


def test_low_quality_documents_get_expected_rejection_reasons(spark):
    rng = random.Random(7)
    noise = " ".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(80))
    template = "".join(
        f"availability=unknown; description=none; item {n}\n" for n in range(130)
    )
    repeated = random_text(rng, 15)
    cases = [
        (random_text(rng, 2000), None),
        (random_text(rng, 20), None),
        (random_text(rng, 19), "too_few_words"),
        (f"{repeated} {random_text(rng, 70)} {repeated}", None),
        (f"{repeated} {random_text(rng, 69)} {repeated}", "repeated_windows"),
        (template, "repetitive"),
        (noise, "incompressible"),
        (template + noise, "odd_chunks"),
        (f"{random_text(rng, 2000)} {noise[:1500]}", None),
    ]
    documents = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    results = collect_rows(apply_quality_rules(documents).orderBy("doc_id"))
    assert [(row["reason"], row["kept"]) for row in results] == [
        (reason, not reason) for _, reason in cases
    ]
    compress = zstandard.ZstdCompressor(write_content_size=False).compress
    for row in results:
        assert row["ratio"] == len(compress(row["text"].encode())) / len(
            row["text"].encode()
        )


def test_compression_bands_keep_all_high_quality_documents(spark, sample):
    positive_df = spark.read.parquet(f"{sample}/labels.parquet").filter("quality = 1")
    results = collect_rows(
        queries.quality_rule_results(spark, sample).join(positive_df, "doc_id")
    )
    assert all(row["kept"] != row["base_failed"] for row in results)
    assert np.mean([row["kept"] for row in results]) > 0.9


def test_rejects_most_low_quality_documents_including_all_long_ones(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    documents = queries.read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    results = queries.quality_rule_results(spark, data_dir).join(documents, "doc_id")
    rows = [
        row
        for row in collect_rows(results.join(labels, "doc_id"))
        if not row["base_failed"]
    ]
    low_quality_rows = [row for row in rows if not row["quality"]]
    assert np.mean([row["kept"] for row in low_quality_rows]) < 0.5
    assert not any(
        row["kept"] for row in low_quality_rows if len(row["text"].encode()) >= 4096
    )
    assert all(row["kept"] for row in rows if row["quality"])

    filtered_df = corpus_pipeline.drop_low_quality(spark, documents, data_dir).join(
        labels, "doc_id"
    )
    expected = [{"doc_id": row["doc_id"]} for row in rows if row["kept"]]
    assert_same_rows(filtered_df.select("doc_id"), expected)


def test_compression_bands_are_invariant_to_duplicates_and_partitioning(spark, sample):
    rows = read_document_rows(sample)
    duplicates = [(None, text) for _, text in rows[:20]] * 100
    baseline_df, with_duplicates_df = (
        apply_quality_rules(df)
        .dropna(subset="doc_id")
        .select("doc_id", "min_ratio", "kept")
        for df in (
            create_documents_df(spark, rows),
            create_documents_df(spark, rows + duplicates).repartition(7),
        )
    )
    assert_same_rows(with_duplicates_df, collect_rows(baseline_df))


def test_rejects_template_dominating_one_length_and_keeps_prose(spark):
    rng = random.Random(10)
    texts = [random_text(rng, rng.randint(200, 1200)) for _ in range(800)]
    menu = " | ".join(rng.choices(random_text(rng, 150).split(), k=400))
    texts += [f"{menu} | page {number}" for number in range(800)]
    results = collect_rows(
        apply_quality_rules(create_documents_df(spark, list(enumerate(texts)))).orderBy(
            "doc_id"
        )
    )
    assert [row["reason"] for row in results] == [None] * 800 + ["repetitive"] * 800


def test_narrowed_bands_match_known_values():
    bands = CompressionBands(usual=((1024, 0.52, 0.2), (4096, 0.46, 0.01)))
    lower_bounds, upper_bounds = bands.narrowed_at(np.array([1024, 4096, 65536]))
    assert lower_bounds == pytest.approx([0.30, 0.425, 0.345])
    assert upper_bounds == pytest.approx([0.75, 0.53, 0.53])


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(8)
    features = rng.random((12, 4000)) < 0.4
    labels = rng.random(4000) < 1 / (1 + np.exp(1 - 3 * features[0] + 2 * features[1]))
    intercept, *weights = lasso_logistic(list(features), labels, penalty=0.01)
    residuals = labels - 1 / (1 + np.exp(-intercept - weights @ features))
    gradient = features @ residuals / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, 0.01, -0.01], abs=1e-5
    )
    assert np.abs(gradient[2:]).max() <= 0.01


def test_rule_ensemble_recovers_known_conjunction_and_compiles_to_spark(spark):
    rng = np.random.default_rng(9)
    train, test = ({name: rng.random(3000) for name in "wxyz"} for _ in range(2))
    model = fit_rule_ensemble(
        train, ((train["x"] > 0.6) & (train["y"] <= 0.3)).astype(int)
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {(c.feature, c.above) for c in top_rule} == {("x", True), ("y", False)}
    assert len(model.weights) < 15 and " and " in str(model)

    df = spark.createDataFrame(pa.table(test))
    score = model.probability({name: df[name] for name in test})
    assert df.filter((score > 0.5) != ((df.x > 0.6) & (df.y <= 0.3))).count() < 30


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    held_out = [row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2]
    scores = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, sample))
    }
    assert len(scores) == len(read_document_rows(sample))
    assert [row for row in labels if scores[row["doc_id"]]["held_out"]] == held_out
    is_correct = [
        scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out
    ]
    assert np.mean(is_correct) > 0.95

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(queries.quality_scores(spark, tmp_path), list(scores.values()))


@pytest.mark.parametrize(
    "labels, max_examples, score",
    [
        ([(None, 1), (3, None), (999, 0)], 10, 1 / 2),
        ([(0, 1), (0, 1), (1, 1), (30, 1), (30, 0)], 10, 4 / 6),
        ([(doc_id, 1) for doc_id in range(40)], 3, 4 / 5),
    ],
)
def test_falls_back_to_smoothed_prior_with_too_few_examples(
    spark, labels, max_examples, score
):
    documents = create_documents_df(spark, odd_rows())
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = collect_rows(
        score_quality(documents, fit_quality_model(documents, labels, max_examples))
    )
    assert [row["score"] for row in scored] == pytest.approx([score] * len(odd_rows()))
    assert {row["predicted"] for row in scored} == {int(score >= 0.7)}
