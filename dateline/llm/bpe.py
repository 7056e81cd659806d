"""Byte-level BPE, with merges vectorized across words.

The symbols of a batch's distinct words are stored in one flat array. Each pass merges all
occurrences of each word's lowest-ranked pair. Ranks are looked up by binary search over the sorted
pair keys, only for pairs changed by the previous pass. Finished words are removed from the array.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.llm import arrays
from dateline.llm.batches import (
    make_batch_udf,
    make_list_array,
    make_struct_array,
    valid_text_bytes,
    with_struct_fields,
)
from dateline.llm.pretokens import split_pretokens
from dateline.llm.texts import Texts, dictionary_encode_strings

# In a tokenizer file, these bytes map to their own code points and the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairCode:
    """A byte-level BPE tokenizer, defined by its vocabulary and merge tables."""

    tokens: pa.Array
    added_tokens: dict[bytes, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCode":
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings.

        Raises ValueError for settings under which that library would produce different ids.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
        }
        id_to_token = {i: content for content, i in added_tokens.items()}
        id_to_token |= {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if i not in id_to_token
        }

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            tokens=pa.array(
                [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            added_tokens=added_tokens,
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens, word_offsets = split_pretokens(Texts.of(texts), self.added_tokens)
        word_idx, distinct_words = dictionary_encode_strings(pretokens.to_arrow())
        ids, word_ids = self._merge(*self._symbols(distinct_words))
        lengths = np.bincount(word_ids, minlength=len(distinct_words))
        ids = ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(lengths)[word_idx], lengths[word_idx]
            )
        ]
        return make_list_array(
            ids, np.diff(arrays.lengths_to_offsets(lengths[word_idx])[word_offsets])
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, skipping out-of-vocabulary ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        tokens = Texts.of(self.tokens.take(pa.array(ids, mask=~in_vocab)))
        row_offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return Texts(tokens.data, tokens.offsets[row_offsets]).to_arrow()

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte or added token) and the word id of each."""
        texts = Texts.of(words)
        symbols = self.byte_ids[texts.data]
        word_ids = arrays.lengths_to_segment_ids(texts.lengths)
        added_tokens = pa.array(list(self.added_tokens), words.type)
        added_idx = pc.index_in(words, added_tokens).fill_null(-1).to_numpy()
        added_starts = texts.offsets[:-1][added_idx >= 0]
        symbols[added_starts] = np.array(list(self.added_tokens.values()))[
            added_idx[added_idx >= 0]
        ]
        keep_mask = (added_idx < 0)[word_ids]
        keep_mask[added_starts] = True
        return symbols[keep_mask], word_ids[keep_mask]

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges. ``ranks[i]`` is the rank of the pair starting at symbol ``i``."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            min_ranks = arrays.run_minimum(ranks, word_ids)
            keep_mask = min_ranks != _NO_RANK
            finished.append((symbols[~keep_mask], word_ids[~keep_mask]))

            # When a pair overlaps itself, as in "aaa", merge every other occurrence from the left.
            pairs = np.flatnonzero((ranks == min_ranks) & keep_mask)
            _, run_lengths = arrays.find_runs(pairs - np.arange(len(pairs)))
            pairs = pairs[arrays.concat_ranges(0, run_lengths) % 2 == 0]
            symbols[pairs] = self.merged_ids[ranks[pairs]]
            keep_mask[pairs + 1] = False
            ranks[pairs] = ranks[np.maximum(pairs - 1, 0)] = -1

            symbols = symbols[keep_mask]
            word_ids = word_ids[keep_mask]
            ranks = ranks[keep_mask]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word_ids, changed)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        key_idx = np.minimum(
            np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1
        )
        same_word = (right_idx > left_idx) & (word_ids[left_idx] == word_ids[right_idx])
        return np.where(
            same_word & (self.pair_keys[key_idx] == keys),
            self.pair_ranks[key_idx],
            _NO_RANK,
        )


def encode(documents: DataFrame, tokenizer: BytePairCode) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    Special tokens already in the text are mapped to their ids. Null or empty text produces no ids,
    and invalid UTF-8 is read as U+FFFD. Each row is encoded independently, without truncation.
    """
    encode_udf = make_batch_udf(tokenizer.encode, "array<int>")
    return documents.withColumn("token_ids", encode_udf(valid_text_bytes()))


def decode(encoded: DataFrame, tokenizer: BytePairCode) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, including special tokens.

    Null and unknown ids are skipped, and incomplete UTF-8 sequences decode to U+FFFD.
    """
    decoded = make_batch_udf(tokenizer.decode, "binary", 1 << 20)(F.col("token_ids"))
    return encoded.withColumn("decoded_text", F.make_valid_utf8(decoded.cast("string")))


def round_trip(documents: DataFrame, tokenizer: BytePairCode) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = tokenizer.encode(texts)
        return make_struct_array(
            token_ids=token_ids, decoded_text=tokenizer.decode(token_ids)
        )

    return_type = "token_ids array<int>, decoded_text string"
    return with_struct_fields(
        documents, make_batch_udf(encode_and_decode, return_type)(valid_text_bytes())
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normaliser or affixes."
        )
