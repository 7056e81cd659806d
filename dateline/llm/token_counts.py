"""Count unigram model tokens using Viterbi segmentation over a shared prefix trie.

The best segmentation of a prefix does not depend on what follows it. The distinct words in a batch
are therefore inserted into a trie level by level, and each node's forward score and token count are
computed once for all words with that prefix. A word's token count is read from its terminal node.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from dateline.llm import arrays
from dateline.llm.batches import (
    make_batch_udf,
    make_struct_array,
    valid_text_bytes,
    with_struct_fields,
)
from dateline.llm.texts import Texts, Words

WORD_START = "▁"

# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_NO_STATE, _ROOT = 0, 1

# At or below this many words, vectorization is not worth its overhead, regardless of word length.
_FEW_WORDS = 16


def read_unigram_scores(path: str | Path) -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model.

    BPE models store integer ranks instead, which are converted to probabilities using Zipf's law.
    Token counts then come from a unigram model over the same pieces and approximate the BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    ids.sort(key=lambda i: -model.get_score(i))
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(zip(map(model.id_to_piece, ids), scores.tolist()))


def count_tokens(documents: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_words`` and ``n_tokens``, using the most likely segmentation of each word.

    ``scores`` maps each piece to its log probability. Words are split on ASCII whitespace and
    prefixed with ``WORD_START``. An out-of-vocabulary character counts as one token per UTF-8 byte.
    Ties between segmentations go to the one with the longest final piece.

    Null texts and texts without words have no tokens. Rows are independent, so there is no shuffle.
    """
    count_batch = partial(_count_batch_tokens, _Pieces.of(scores))
    count_udf = make_batch_udf(count_batch, "n_words long, n_tokens long", 4 << 20)
    return with_struct_fields(documents, count_udf(valid_text_bytes()))


@dataclass(frozen=True)
class _Pieces:
    """The vocabulary as a finite automaton with one state per piece prefix."""

    transitions: dict[int, int]
    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    unknown_score: float

    @classmethod
    def of(cls, scores: Mapping[str, float]) -> "_Pieces":
        transitions, final_states = {}, []
        for piece in scores:
            state = _ROOT
            for character in piece:
                edge = state << _CODE_POINT_BITS | ord(character)
                state = transitions.setdefault(edge, _ROOT + 1 + len(transitions))
            final_states.append(state)
        state_scores = np.full(_ROOT + 1 + len(transitions), -np.inf)
        state_scores[final_states] = list(scores.values())
        edges, targets = np.array(sorted(transitions.items())).T.copy()
        return cls(
            transitions,
            edges,
            targets,
            state_scores,
            min(scores.values()) - _UNKNOWN_PENALTY,
        )

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state for each state and code point, or ``_NO_STATE`` if none exists."""
        edges = states << _CODE_POINT_BITS | code_points
        indices = np.minimum(np.searchsorted(self.edges, edges), len(self.edges) - 1)
        return np.where(self.edges[indices] == edges, self.targets[indices], _NO_STATE)


@dataclass(frozen=True)
class _Level:
    """The trie nodes at one depth, each with its token count and partial matches.

    A partial match is a suffix of the node's prefix that is also a prefix of some piece. It stores
    its automaton state and the forward score and token count of the ancestor where it starts.
    Matches are ordered longest first. The last is empty and holds the node's own score and count.
    """

    offsets: np.ndarray
    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray

    @classmethod
    def root(cls) -> "_Level":
        return cls(
            np.array([0, 1]), np.array([_ROOT]), np.zeros(1), np.zeros(1, np.int64)
        )

    def token_counts(self, nodes: np.ndarray) -> np.ndarray:
        return self.counts[self.offsets[nodes + 1] - 1]

    def count_below(self, pieces: _Pieces, node: int, code_points: list[int]) -> int:
        """Return the token count at the end of a single path. Scalar version of ``children``."""
        node_slice = slice(self.offsets[node], self.offsets[node + 1])
        matches = [
            *zip(
                *(
                    field[node_slice].tolist()
                    for field in (self.states, self.scores, self.counts)
                )
            )
        ]
        for code_point in code_points:
            advanced = [
                (
                    pieces.transitions.get(
                        state << _CODE_POINT_BITS | code_point, _NO_STATE
                    ),
                    *rest,
                )
                for state, *rest in matches
            ]
            candidates = [
                (score + pieces.scores.item(state), count + 1)
                for state, score, count in advanced
            ]
            if candidates[-1][0] == -np.inf:
                _, score, count = advanced[-1]
                candidates[-1] = score + pieces.unknown_score, count + len(
                    chr(code_point).encode()
                )
            matches = [match for match in advanced if match[0] != _NO_STATE]
            matches.append((_ROOT, *max(candidates, key=itemgetter(0))))
        return matches[-1][2]

    def children(
        self, pieces: _Pieces, parents: np.ndarray, code_points: np.ndarray
    ) -> "_Level":
        n_matches = np.diff(self.offsets)[parents]
        match_ids = arrays.concat_ranges(self.offsets[parents], n_matches)
        node_ids = arrays.lengths_to_segment_ids(n_matches)
        states = pieces.advance(self.states[match_ids], code_points[node_ids])
        scores = self.scores[match_ids]
        counts = self.counts[match_ids]

        offsets = arrays.lengths_to_offsets(n_matches)
        candidate_scores = scores + pieces.scores[states]
        candidate_counts = counts + 1
        single_char_indices = offsets[1:] - 1
        unknown = single_char_indices[np.isinf(candidate_scores[single_char_indices])]
        candidate_scores[unknown] = scores[unknown] + pieces.unknown_score
        candidate_counts[unknown] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[node_ids[unknown]]
        )

        best_scores = np.maximum.reduceat(candidate_scores, offsets[:-1])
        best_indices = np.flatnonzero(candidate_scores == best_scores[node_ids])
        best_counts = candidate_counts[
            best_indices[arrays.find_runs(node_ids[best_indices])[0]]
        ]

        is_active = states != _NO_STATE
        n_active = np.bincount(node_ids[is_active], minlength=len(parents))
        end_offsets = np.cumsum(n_active)
        return _Level(
            arrays.lengths_to_offsets(n_active + 1),
            np.insert(states[is_active], end_offsets, _ROOT),
            np.insert(scores[is_active], end_offsets, best_scores),
            np.insert(counts[is_active], end_offsets, best_counts),
        )


def _count_batch_tokens(pieces: _Pieces, column: pa.Array) -> pa.StructArray:
    words = Words(Texts.of(column))
    word_ids, distinct_words = words.numbered()
    tokens_per_word = _terminal_counts(pieces, Texts.of(distinct_words))[word_ids]
    n_tokens = np.diff(arrays.lengths_to_offsets(tokens_per_word)[words.offsets])
    return make_struct_array(n_words=words.counts, n_tokens=n_tokens)


def _terminal_counts(pieces: _Pieces, words: Texts) -> np.ndarray:
    code_points, offsets = words.code_points()
    level = _Level.root().children(pieces, np.array([0]), np.array([ord(WORD_START)]))
    counts = np.zeros(len(words), np.int64)
    pending = np.arange(len(words))
    positions = offsets[:-1]
    nodes = np.zeros_like(counts)
    while len(pending) > _FEW_WORDS:
        edges = nodes << _CODE_POINT_BITS | code_points[positions]
        edges, nodes = np.unique(edges, return_inverse=True)
        level = level.children(pieces, *np.divmod(edges, 1 << _CODE_POINT_BITS))
        is_done = positions + 1 == offsets[pending + 1]
        counts[pending[is_done]] = level.token_counts(nodes[is_done])
        pending = pending[~is_done]
        positions = positions[~is_done] + 1
        nodes = nodes[~is_done]
    for word_id, position, node in zip(pending, positions, nodes):
        suffix = code_points[position : offsets[word_id + 1]].tolist()
        counts[word_id] = level.count_below(pieces, node, suffix)
    return counts
