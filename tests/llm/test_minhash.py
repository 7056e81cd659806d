"""Check near-duplicate clusters against a brute-force pairwise comparison."""

import random

import pytest

from dateline.llm import components, linking, minhash, queries
from dateline.llm.components import LINKS, connected_components
from dateline.llm.minhash import match_threshold, near_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    crowded_rows,
    create_documents_df,
    odd_rows,
    random_text,
    mutate_words,
    read_document_rows,
)
from tests.support.compare import assert_same_rows


def drifting_rows():
    """Return a chain of texts, each mutated from the last, so the ends link only transitively."""
    rng = random.Random(4)
    texts = [random_text(rng, 150)]
    for _ in range(79):
        texts.append(mutate_words(rng, texts[-1], rng.choice([2, 5, 8, 10])))
    return list(zip(rng.sample(range(500), 80), texts))


@pytest.mark.parametrize(
    "rows, width, block_size",
    [(odd_rows, 5, 256), (crowded_rows, 2, 16), (drifting_rows, 2, 3)],
)
def test_clusters_match_brute_force(spark, monkeypatch, rows, width, block_size):
    monkeypatch.setattr(minhash, "_LONGEST_COUNTED_LIST", 40)
    result = near_duplicates(
        create_documents_df(spark, rows()), width, block_size=block_size
    )
    assert_same_rows(result.drop("text"), plain.near_duplicate_clusters(rows(), width))


def test_jaccard_threshold_is_exact_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(linking, "MAX_BROADCAST_BYTES", 0)

    def make_text(prefix: str, n_bigrams: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_bigrams + 1))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    result = near_duplicates(create_documents_df(spark, rows), shingle_words=2)
    assert {row.doc_id: row.component_id for row in result.collect()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_query_uses_bigram_shingles(spark, sample):
    expected = plain.near_duplicate_clusters(read_document_rows(sample), 2)
    assert_same_rows(queries.near_duplicate_classes(spark, sample), expected)


def test_match_threshold_follows_binomial_tail():
    # For X ~ Binomial(4, 0.5), P(X = 0) = 1/16 and P(X <= 1) = 5/16.
    assert [match_threshold(4, 0.5, rate) for rate in (0.01, 0.1, 0.4)] == [1, 1, 2]
    assert match_threshold(128, 1, 1e-6) == 128


def test_long_chain_split_across_tasks_forms_one_component(
    spark, monkeypatch, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    monkeypatch.setattr(components, "_NODES_PER_FOREST", 1)
    chain = random.Random(5).sample(range(1, 100), 40)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (200, 201), (300, 300)], LINKS
    )
    expected = {node: min(chain) for node in chain if node != min(chain)} | {201: 200}
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
