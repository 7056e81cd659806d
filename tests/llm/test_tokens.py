"""Test BPE encoding and unigram token counts against the ``tokenizers`` library."""

import hashlib
import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from dateline.llm import bpe, queries
from dateline.llm.token_counts import WORD_START, count_tokens, read_unigram_scores
from dateline.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import create_documents_df, odd_rows, read_document_rows
from tests.llm.plain import split_words
from tests.support.compare import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    *"'stredvlmS a0!é語🙂²\n\t\r\x1c\x85\xa0 ́",
    "'ll",
    "'re",
    "aaaaa",
    "<|endoftext|>",
]
tricky_text = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.BPE_FILE)))


@pytest.fixture(scope="module")
def code():
    return bpe.BytePairCode.from_file(resolve_tokenizer_path(queries.BPE_FILE))


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(tricky_text, min_size=1))
def test_token_ids_match_reference_and_decode_to_original_text(library, code, texts):
    ids = code.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert code.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_bpe_round_trips_edge_case_rows(spark, library, code):
    for row in collect_rows(
        bpe.decode(bpe.encode(create_documents_df(spark, odd_rows()), code), code)
    ):
        assert row["token_ids"] == library.encode(row["text"] or "").ids
        assert row["decoded_text"] == (row["text"] or "")


def test_invalid_utf8_and_token_id_handling_matches_reference(spark, library, code):
    rng = random.Random(10)
    id_sequences = [
        [99_999, 50_256, *rng.choices(range(300), k=20)] for _ in range(200)
    ]
    df = spark.createDataFrame([(None,), *zip(id_sequences)], "token_ids array<int>")
    for row in collect_rows(bpe.decode(df, code)):
        assert row["decoded_text"] == library.decode(row["token_ids"] or [], False)

    # Deliberately corrupted text: the middle byte is not valid UTF-8.
    corrupt_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert bpe.encode(corrupt_df, code).first().token_ids == library.encode("a�b").ids


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCode.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_returns_digests_of_token_ids_and_decoded_text(spark, sample, library):
    def build_expected_row(doc_id: int, text: str) -> dict:
        ids = library.encode(text, add_special_tokens=False).ids
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, False).encode()
            ).hexdigest(),
        }

    expected = [build_expected_row(*row) for row in read_document_rows(sample)]
    assert_same_rows(queries.token_digests(spark, sample), expected)


def viterbi_counts(rows, scores: dict[str, float]) -> list[dict]:
    min_score = min(scores.values())
    fallback = [
        (token, min_score) for token in ["<unk>", *map("<0x{:02X}>".format, range(256))]
    ]
    model = Unigram([*fallback, *scores.items()], unk_id=0, byte_fallback=True)
    return [
        {
            "doc_id": doc_id,
            "n_words": len(split_words(text)),
            "n_tokens": sum(
                len(model.tokenize(WORD_START + word)) for word in split_words(text)
            ),
        }
        for doc_id, text in rows
    ]


def test_trie_counts_match_per_word_viterbi(spark, sample):
    scores = read_unigram_scores(resolve_tokenizer_path(queries.PIECE_FILE))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    expected = viterbi_counts(read_document_rows(sample), scores)
    assert_same_rows(queries.unigram_token_counts(spark, sample), expected)
    counts_df = count_tokens(create_documents_df(spark, odd_rows()), scores).drop(
        "text"
    )
    assert_same_rows(counts_df, viterbi_counts(odd_rows(), scores))


def test_segmentation_maximizes_likelihood_and_breaks_ties_by_longest_last_piece(spark):
    scores = {WORD_START: -1, "a": -1, "b": -1, "c": -1, "ab": -2, "bc": -5}
    rows = list(enumerate(["ab", "bc", "a語", "ab bc", None]))
    counts_df = count_tokens(create_documents_df(spark, rows), scores).orderBy("doc_id")
    assert [row.n_tokens for row in counts_df.collect()] == [2, 3, 5, 5, 0]
