"""Vectorized pre-tokenization of text batches for a byte-level tokenizer.

A pre-token is an English contraction such as ``'ll``; a run of letters, numbers or other symbols,
with an optional leading space; or a run of whitespace.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from dateline.llm import arrays
from dateline.llm.texts import Texts

_CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"

# One example each of the letter, number and symbol classes. Any other character is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITE_SPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def split_pretokens(
    texts: Texts, added_tokens: Collection[bytes]
) -> tuple[Texts, np.ndarray]:
    """Return all pre-tokens and each text's offset into them, ending with the total count.

    Added tokens are matched first, and each becomes a separate pre-token.
    """
    char_offsets = np.append(
        np.flatnonzero(~texts.continuation_bytes()), len(texts.data)
    )
    code_points, text_offsets = texts.code_points()
    added_starts, added_ends = np.searchsorted(
        char_offsets, _find_token_boundaries(texts, added_tokens)
    )

    is_forced = np.zeros(len(code_points) + 1, bool)
    is_forced[np.concatenate([text_offsets, added_starts, added_ends])] = True
    is_boundary = _boundary_mask(code_points, is_forced) & ~arrays.coverage_mask(
        len(is_forced), added_starts + 1, added_ends
    )
    offsets = char_offsets[is_boundary]
    return Texts(texts.data, offsets), np.searchsorted(offsets, texts.offsets)


def _boundary_mask(code_points: np.ndarray, is_forced: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token boundaries between characters, including all forced ones."""
    char_classes = _classify_characters(code_points)
    is_boundary = is_forced.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _WHITE_SPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_forced[1:-1]
    )
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_forced[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify each character using the Unicode tables of the reference ``tokenizers`` library."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(char: str) -> int:
        class_matches = (
            len(pre_tokenize(example + char)) == 1 for example in _CHAR_CLASS_EXAMPLES
        )
        return [*class_matches, True].index(True)

    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    lookup[alphabet] = [classify(chr(code_point)) for code_point in alphabet]
    return lookup[code_points]


def _find_token_boundaries(texts: Texts, tokens: Collection[bytes]) -> np.ndarray:
    """Return the start and end byte offsets of the tokens, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    data = texts.data.tobytes()
    offsets = texts.offsets.tolist() if tokens else []
    spans = [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
