"""Per-text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np

from dateline.llm import arrays
from dateline.llm.texts import Texts, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

REPETITION_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STYLE_COUNTS = (
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)


class TextCounts:
    """Per-text counts for a batch, computed from a single tokenisation pass."""

    def __init__(self, texts: Texts):
        self.texts, self.words = texts, Words(texts)
        self.rows = self.words.rows()
        # Prefix word IDs with the row index so that repeats are never matched across texts.
        self.numbers = self.rows.astype(np.int64) << 32 | self.words.numbered()[0]

    def repetition(self) -> dict[str, np.ndarray]:
        """Count words, their code points, symbols, duplicate lines and words in repeated windows."""
        texts, words = self.texts, self.words
        word_bytes = np.diff(
            arrays.lengths_to_offsets(words.ends - words.starts)[words.offsets]
        )
        starts = words.window_starts(REPEAT_WINDOW)
        starts, _ = arrays.repeated_windows(self.numbers, starts, REPEAT_WINDOW)
        counts = (
            words.counts,
            word_bytes - texts.count(texts.continuation_bytes()),
            texts.count(texts.among(SYMBOLS)),
            np.fromiter(map(_count_duplicate_lines, texts), np.int64, len(texts)),
            self._per_text(
                arrays.coverage_mask(len(words), starts, starts + REPEAT_WINDOW)
            ),
        )
        return dict(zip(REPETITION_COUNTS, counts, strict=True))

    def style(self) -> dict[str, np.ndarray]:
        """Count lines, distinct words, short words (up to three bytes), consecutive duplicate
        words, and ASCII capitals, digits and punctuation."""
        texts, words = self.texts, self.words
        counts = (
            texts.count(texts.among(b"\n")) + (texts.lengths > 0),
            self._per_text(arrays.find_runs(np.sort(self.numbers))[0]),
            self._per_text(words.ends - words.starts <= 3),
            words.counts - self._per_text(arrays.find_runs(self.numbers)[0]),
            texts.count(texts.among(string.ascii_uppercase.encode())),
            texts.count(texts.among(string.digits.encode())),
            texts.count(texts.among(string.punctuation.encode())),
        )
        return dict(zip(STYLE_COUNTS, counts, strict=True))

    def _per_text(self, selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows[selected_words], minlength=len(self.texts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
