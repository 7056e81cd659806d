"""Detect short license notices with fuzzy matching that tolerates typos and corrupted text.

A notice that allows k edits is split into k + 1 seeds; by the pigeonhole principle, any occurrence
contains at least one exact seed. A single Aho-Corasick pass finds all seeds, and the ``regex``
library's bounded-error matching then verifies the few candidate positions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.llm.batches import (
    make_batch_udf,
    make_struct_array,
    valid_text_bytes,
    with_struct_fields,
)
from dateline.llm.texts import Texts


@dataclass(frozen=True)
class LicenseNotice:
    """A lowercase, single-spaced phrase that maps to a license label.

    Exact matches of a ``base`` notice are also flagged separately to provide a fixed baseline.
    """

    label: str
    phrase: str
    max_edits: int = 0
    base: bool = False


# Names and boilerplate of common licenses. Phrases that are short, or within a character or two of
# another license's phrase, allow few or no edits.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "apache license version 2 0", 3),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "cc by", base=True),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("gfdl", "free documentation license", 2),
    LicenseNotice("gpl", "general public license", 2, base=True),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "all rights reserved", 2, base=True),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)
_RESULT_SCHEMA = (
    "n_words long, notices array<struct<label: string, word: long, start: long, end: long, "
    "edits: int, score: double, base: boolean>>"
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, their distinct ``labels`` and the best ``score``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters; separators
    are ignored. Each match has a ``label``, the index of its first ``word``, the ``start`` and
    ``end`` code point offsets of its words, the number of ``edits``, a ``score`` (the unedited
    fraction of the phrase) and a flag for exact ``base`` matches. Matches may overlap.

    Null texts and texts with no matches get empty lists and score 0. Each row is scanned separately.
    """
    if not notices or not all(
        0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "Give at least one notice, each with fewer edits than characters."
        )
    scan_udf = make_batch_udf(
        lambda texts: _LicenseScanner(notices).scan(texts), _RESULT_SCHEMA, 8 << 20
    )
    scanned = with_struct_fields(documents, scan_udf(valid_text_bytes()))
    score = F.coalesce(F.array_max("notices.score"), F.lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(F.col("notices")), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels from an array of matches."""
    return F.array_sort(F.array_distinct(matches["label"]))


class _LicenseScanner:
    """Match notices in normalized text: lowercase words with one space before and after each."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.seeds = ahocorasick.Automaton()
        self.patterns = {}
        for notice in notices:
            padded, n_seeds = f" {notice.phrase} ", notice.max_edits + 1
            for start, end in pairwise(
                len(padded) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = padded[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice, end)])
            self.patterns[notice] = [
                regex.compile(f"(?:{regex.escape(padded)}){{e<={edits}}}")
                for edits in range(n_seeds)
            ]
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array) -> pa.StructArray:
        n_words, matches = [], []
        for text in Texts.of(texts):
            words = text.translate(_NORMALIZATION_TABLE).split()
            normalized = b" ".join([b"", *words, b""]).decode()
            verified = list(self._verified(normalized))
            n_words.append(len(words))
            matches.append(
                _locate_matches(verified, normalized, text.decode()) if verified else []
            )
        return make_struct_array(
            n_words=n_words, notices=pa.array(matches, pa.list_(_MATCH_TYPE))
        )

    def _verified(
        self, normalized: str
    ) -> Iterator[tuple[LicenseNotice, int, int, int]]:
        """Yield ``(notice, minimum edits, start, end)`` for each verified candidate position."""
        hits = self.seeds.iter(normalized)
        for notice, start in {
            (n, last + 1 - end) for last, seeds in hits for n, end in seeds
        }:
            end, margin = start + len(notice.phrase) + 2, notice.max_edits
            for edits, pattern in enumerate(self.patterns[notice]):
                if match := pattern.search(
                    normalized, max(start - margin, 0), end + margin
                ):
                    yield notice, edits, *match.span()
                    break


def _locate_matches(
    matches: list[tuple[LicenseNotice, int, int, int]], normalized: str, text: str
) -> list[dict]:
    """Map matches to word spans in the original text, keeping the best per notice and first word."""
    spans = [word.span() for word in _WORD.finditer(text)]
    normalized_starts = np.fromiter(
        accumulate((end - start + 1 for start, end in spans), initial=1), int
    )
    best_matches = {}
    for notice, edits, start, end in sorted(
        matches, key=lambda match: match[1:], reverse=True
    ):
        trimmed_bounds = start + (normalized[start] == " "), end - 1 - (
            normalized[end - 1] == " "
        )
        first, last = (
            np.searchsorted(normalized_starts, trimmed_bounds, "right") - 1
        ).tolist()
        best_matches[first, notice.label, notice.phrase] = {
            "label": notice.label,
            "word": first,
            "start": spans[first][0],
            "end": spans[last][1],
            "edits": edits,
            "score": 1 - edits / len(notice.phrase),
            "base": notice.base and edits == 0,
        }
    return [best_matches[key] for key in sorted(best_matches)]
