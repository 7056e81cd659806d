"""Tests for edit-distance fingerprints and the precision and recall of similarity search."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dateline.llm.edit_distance import bounded_edit_distance
from dateline.llm.fingerprints import (
    EditEmbedding,
    fingerprint_texts,
    similar_documents,
)
from tests.llm import plain
from tests.llm.corpora import create_documents_df, odd_rows, random_text
from tests.support.compare import collect_rows

similar_text = st.lists(
    st.sampled_from(["a", "b", "é", "abcdefghijkl", "a" * 9]), max_size=12
)


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a copy deliberately corrupted by random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("X", 0), ("", 1), ("X", 1)]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@settings(max_examples=300, deadline=None)
@given(similar_text.map("".join), similar_text.map("".join), st.integers(0, 30))
def test_bounded_edit_distance_matches_reference(left, right, limit):
    distance = plain.edit_distance(left, right)
    left, right = (np.array(list(map(ord, text)), np.int32) for text in (left, right))
    assert bounded_edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_similarity_decreases_with_edits_and_reflects_entire_text():
    rng = random.Random(12)
    # Equal-length texts are sampled at the same steps, so vary the length to average out the bias.
    texts = [random_text(rng, int(100 * 1.1**i)) for i in range(40)]

    def mean_similarity(mutate) -> float:
        fingerprints = EditEmbedding().fingerprints(
            pa.array(texts + [mutate(text) for text in texts])
        )
        return (fingerprints[:40] == fingerprints[40:]).mean()

    scores = [
        mean_similarity(lambda text: add_typos(rng, text, n))
        for n in (0, 1, 10, 50, 200)
    ]
    assert scores == sorted(scores, reverse=True) and scores[0] == 1 and scores[1] > 0.9
    assert mean_similarity(lambda text: "X" + text) > 0.9
    assert (
        0.7
        < mean_similarity(lambda text: text[: -len(text) // 4].ljust(len(text), "X"))
        < 0.8
    )
    assert mean_similarity(lambda text: random_text(rng, 400)) < 0.1


def test_fingerprint_is_independent_of_other_rows(spark):
    for row in collect_rows(fingerprint_texts(create_documents_df(spark, odd_rows()))):
        expected = EditEmbedding().fingerprints(pa.array([row["text"] or ""]))
        assert row["fingerprint"] == expected.tobytes().hex()
        assert bool(row["text"]) == expected.any()


def test_compares_text_columns_by_bands_and_edit_distance(spark):
    rng = random.Random(13)
    text = random_text(rng, 300)
    drafts = [text, text[:700] + "XYZ" + text[701:], text[:-300], random_text(rng, 300)]
    rows = [(text, draft) for draft in drafts] + [(None, "")]
    pairs_df = spark.createDataFrame(rows, "text string, draft string")
    actual = collect_rows(fingerprint_texts(pairs_df, {"draft": "draft"}))
    assert [row["draft_edits"] for row in actual] == [0, 3, None, None, 0]
    assert [row["draft_bands"] > 0 for row in actual] == [True, True, True, False, True]
    assert [row["near_draft"] == 1 for row in actual] == [
        True,
        False,
        False,
        False,
        True,
    ]


def test_similarity_search_has_high_recall_and_no_false_positives(spark):
    rng = random.Random(14)
    texts = [None, "", ""]
    for _ in range(100):
        text = random_text(rng, rng.randint(50, 400))
        texts += [
            text,
            add_typos(rng, text, len(text) // 105),
            add_typos(rng, text, len(text) // 30),
        ]
    texts += [texts[3]] * 50 + [add_typos(rng, texts[6], 1) for _ in range(50)]

    actual = collect_rows(
        similar_documents(
            create_documents_df(spark, list(enumerate(texts))), block_size=8
        )
    )
    component_ids = np.array(
        [row["component_id"] for row in sorted(actual, key=lambda r: r["doc_id"])]
    )
    original_ids = np.arange(3, 303, 3)
    assert (
        component_ids[:3].tolist() == [0, 1, 2]
        and component_ids[303:].tolist() == [3] * 50 + [6] * 50
    )
    assert (component_ids[original_ids] == original_ids).all()
    assert (component_ids[original_ids + 2] == original_ids + 2).all()
    assert (component_ids[original_ids + 1] == original_ids).mean() >= 0.9
