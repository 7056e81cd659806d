"""Test each corpus pipeline stage against its input, and the full pipeline on edge cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dateline.llm import queries
from dateline.llm.vocabularies import resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import (
    crowded_rows,
    create_documents_df,
    odd_rows,
    read_document_rows,
)
from tests.support.compare import collect_rows


def to_id_text_pairs(rows: list[dict]) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory) -> list[list[dict]]:
    """Return the input rows followed by each stage's output rows.

    The input combines sample and edge-case rows, with extra columns whose names collide with
    those the stages use.
    """
    sample = [
        (100 + doc_id, text)
        for doc_id, text in read_document_rows(data_root / "sf0.001")
    ]
    columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.nullif(F.col("doc_id") % 4, F.lit(0)).cast("string"),
        "n_chars": F.length("text").cast("long"),
        **{
            name: F.lit("mine") for name in ("kept", "kept_text", "copies", "token_ids")
        },
    }
    docs = create_documents_df(spark, odd_rows() + sample).withColumns(columns)
    output_dir = tmp_path_factory.mktemp("stages")
    results = [collect_rows(docs)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        results.append(collect_rows(docs := spark.read.parquet(f"{output_dir}/{name}")))
    return results


def test_intermediate_stages_preserve_input_columns(tables):
    for table in tables[1:-1]:
        assert list(table[0]) == list(tables[0][0])
        assert {(row["kept"], row["kept_text"], row["copies"]) for row in table} == {
            ("mine",) * 3
        }
        assert all(row["n_chars"] == len(row["text"]) for row in table)


def test_quality_filter_drops_failing_rows_and_keeps_most_others(tables):
    def passes_base_rules(text: str | None) -> bool:
        counts = plain.base_statistics(text)
        return (
            counts["n_words"] >= 20
            and 100 * counts["n_repeat_words"] <= 30 * counts["n_words"]
        )

    passing = Counter(
        row for row in to_id_text_pairs(tables[0]) if passes_base_rules(row[1])
    )
    assert (
        Counter(to_id_text_pairs(tables[1])) <= passing
        and len(tables[1]) >= passing.total() - 2
    )


def test_keeps_one_document_per_near_duplicate_cluster(tables):
    rows = to_id_text_pairs(tables[1])
    kept = {
        row
        for row, ref in zip(rows, plain.near_duplicate_clusters(rows, 5))
        if ref["kept"]
    }
    assert Counter(to_id_text_pairs(tables[2])) == Counter(kept) and len(kept) < len(
        set(rows)
    )


def test_removes_repeated_passages(tables):
    deduped = plain.remove_duplicate_bytes(to_id_text_pairs(tables[2]), 50)
    expected = Counter(
        (row["doc_id"], row["kept_text"]) for row in deduped if row["kept_text"]
    )
    assert (
        Counter(to_id_text_pairs(tables[3]))
        == expected
        != Counter(to_id_text_pairs(tables[2]))
    )


def test_empty_document_filter_does_not_evaluate_udf_twice(spark, tmp_path):
    rows = crowded_rows(30)
    result = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, rows), str(tmp_path)
    )
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )

    deduped = plain.remove_duplicate_bytes(rows, 50)
    expected = Counter(
        (row["doc_id"], row["kept_text"]) for row in deduped if row["kept_text"]
    )
    assert Counter(
        to_id_text_pairs(collect_rows(result))
    ) == expected and expected.total() < len(rows)


def test_mixture_upsamples_rows_to_target_size(tables):
    copies = Counter(to_id_text_pairs(tables[4]))
    assert set(copies) <= set(to_id_text_pairs(tables[3])) and max(copies.values()) == 2
    word_counts = [len(plain.split_words(row["text"])) for row in tables[3]]
    n_sampled_words = sum(len(plain.split_words(row["text"])) for row in tables[4])
    assert abs(n_sampled_words - 1.5 * sum(word_counts)) <= sum(
        sorted(word_counts)[-5:]
    )


def test_tokenizes_every_row_in_mixture(tables):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BPE_FILE)))
    expected = Counter(
        (i, *tokenizer.encode(text).ids) for i, text in to_id_text_pairs(tables[4])
    )
    assert Counter((row["doc_id"], *row["token_ids"]) for row in tables[5]) == expected


def test_pipeline_handles_empty_input(spark, sample, tmp_path):
    queries.read_documents(spark, sample).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and result.columns[:2] == ["doc_id", "n_tokens"]
