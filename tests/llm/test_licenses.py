"""Check license detection against naive word matching and an exhaustive edit-distance search."""

import random
import re

import pytest

from dateline.llm import queries
from dateline.llm.licenses import LICENSE_NOTICES, LicenseNotice, scan_licenses
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    odd_rows,
    random_text,
    read_document_rows,
)
from tests.support.compare import assert_same_rows, collect_rows

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.ascii_lower(text))


def expected_base_matches(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_base_matches_agree_with_naive_word_matching(spark, data_root, tmp_path):
    edge_cases = [
        "CC-BY cc_by, cc cc by by",
        "acc by; cc bye; ccby; ©all rights reserved",
        "ALL\nRIGHTS -- RESERVED.General Public License",
        "general public licenses, general public licence, all all rights reserved reserved",
        "filler " * 30_000 + "all rights reserved",
    ]
    rows = [
        *odd_rows(),
        *enumerate(edge_cases),
        *read_document_rows(data_root / "sf0.001"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(queries.license_notices(spark, tmp_path))
    expected = [expected_base_matches(*row) for row in rows]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    for row in actual:
        assert {*row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0


def test_seeded_search_matches_exhaustive_search(spark):
    rng = random.Random(11)

    # Deliberately corrupt each notice with up to max_edits + 1 edits.
    def corrupt_notice(notice: LicenseNotice) -> str:
        text = notice.phrase
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", "x", "é", " "])
                + text[pos + rng.randint(0, 1) :]
            )
        return f"{random_text(rng, rng.randint(0, 1))} {text} {random_text(rng, rng.randint(0, 1))}"

    rows = list(enumerate(corrupt_notice(notice) for notice in LICENSE_NOTICES * 8))
    for row in collect_rows(scan_licenses(create_documents_df(spark, rows))):
        normalised = f" {' '.join(split_words(row['text']))} "
        edits = {
            n: plain.edit_distance(f" {n.phrase} ", normalised, anywhere=True)
            for n in LICENSE_NOTICES
        }
        matches = [
            notice for notice in LICENSE_NOTICES if edits[notice] <= notice.max_edits
        ]
        assert row["labels"] == sorted({notice.label for notice in matches}), row[
            "text"
        ]
        assert row["score"] == max(
            (1 - edits[n] / len(n.phrase) for n in matches), default=0
        )


def test_match_offsets_refer_to_original_text(spark):
    text = "語 🙂… (c) 2020,  All  Rihgts\n-Reserved!! More."
    (match,) = scan_licenses(create_documents_df(spark, [(1, text)])).first().notices
    assert text[match.start : match.end] == "All  Rihgts\n-Reserved"
    assert (match.label, match.word, match.edits, match.base) == (
        "reserved",
        4,
        2,
        False,
    )


def test_rejects_notice_that_would_match_any_text(spark):
    with pytest.raises(ValueError, match="fewer edits"):
        scan_licenses(create_documents_df(spark, []), [LicenseNotice("any", "mit", 3)])
