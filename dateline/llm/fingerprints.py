"""Edit distance fingerprints based on a randomised embedding into Hamming space.

A random walk over a text emits its current character at each step, then stays or advances based on
a random bit that depends only on the step and character. All texts share the bits, so two walks
misaligned by an edit soon realign and stay aligned (Chakraborty, Goldenberg and Koucký,
2016). A fingerprint samples the steps of several walks. LSH banding of the samples generates
candidate pairs, which are verified by edit distance (Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.llm import arrays, linking
from dateline.llm.batches import (
    make_batch_udf,
    make_list_array,
    make_struct_array,
    temp_column_name,
    valid_text_bytes,
    with_struct_fields,
)
from dateline.llm.edit_distance import bounded_edit_distance
from dateline.llm.exchange import address_columns
from dateline.llm.texts import Texts, dictionary_encode_strings

# Characters map to symbols 1 to 255; collisions can only reduce distances. 0 terminates a text.
_ALPHABET_SIZE = 256
_STEPS_PER_CHUNK = 128
_MAX_STEPS = 1 << 33


@dataclass(frozen=True)
class EditEmbedding:
    """Embedding parameters, including the shared random seed and the similarity threshold.

    A fingerprint stores ``samples`` one-byte samples for each of ``walks`` walks. A band consists
    of ``band_width`` random samples from one walk. Two texts are similar if their edit distance is
    at most ``max_edit_share`` times the length of the longer text.
    """

    walks: int = 4
    samples: int = 64
    bands: int = 128
    band_width: int = 8
    max_edit_share: float = 0.01
    seed: int = 0

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of fingerprint bytes per text, vectorised across all texts and walks."""
        encoded = [
            (_code_points(text) % 255 + 1).astype(np.uint8) for text in Texts.of(texts)
        ]
        symbols = np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)
        starts = arrays.lengths_to_offsets([len(text) + 1 for text in encoded])[:-1]
        positions = np.tile(starts, (self.walks, 1))
        rows = np.arange(len(starts))
        walk_offsets = _ALPHABET_SIZE * np.arange(self.walks)[:, None]

        result = np.zeros((len(rows), self.walks, self.samples), np.uint8)
        schedule = self._sampled()
        for first_step in count(0, _STEPS_PER_CHUNK):
            active = symbols[positions].any(axis=0)
            positions = np.ascontiguousarray(positions[:, active])
            rows = rows[active]
            if not len(rows):
                return result.reshape(len(result), -1)
            for step, advance_bits in enumerate(self._coins(first_step), first_step):
                current = symbols.take(positions)
                for walk, sample, mask in schedule.get(step, ()):
                    in_bounds = current[walk] != 0
                    result[rows[in_bounds], walk, sample] = (
                        current[walk, in_bounds] ^ mask
                    )
                positions += advance_bits.take(current + walk_offsets)

    def band_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Hash each band of each fingerprint."""
        draws = self._random(2, np.arange(self.bands * self.samples)).reshape(
            self.bands, -1
        )
        walk_offsets = np.arange(self.bands) % self.walks * self.samples
        keys = np.arange(self.bands, dtype=np.uint64)
        for sample_indices in np.argsort(draws, axis=1)[:, : self.band_width].T:
            keys = (
                keys * arrays.GOLDEN_RATIO_64
                + fingerprints[:, walk_offsets + sample_indices]
            )
        return arrays.hash64(keys).view(np.int64)

    def verified_edits(self, left: bytes, right: bytes) -> int | None:
        """Return the edit distance of two texts, or None if it exceeds the similarity threshold."""
        left = _code_points(left)
        right = _code_points(right)
        limit = int(self.max_edit_share * max(len(left), len(right)))
        return bounded_edit_distance(left, right, limit)

    def _random(self, stream_id: int, counters: np.ndarray) -> np.ndarray:
        stream_seed = arrays.hash64(np.array([self.seed << 2 | stream_id]))
        return arrays.hash64(
            counters.astype(np.uint64) * arrays.GOLDEN_RATIO_64 + stream_seed
        )

    def _coins(self, first_step: int) -> np.ndarray:
        """Return advance bits per walk and symbol for a chunk of steps; 0 for the terminator."""
        words = self.walks * _ALPHABET_SIZE // 64
        bits = self._random(
            0, np.arange(first_step * words, (first_step + _STEPS_PER_CHUNK) * words)
        )
        advance_bits = np.unpackbits(bits.astype("<u8").view(np.uint8)).reshape(
            _STEPS_PER_CHUNK, -1
        )
        advance_bits[:, ::_ALPHABET_SIZE] = 0
        return advance_bits

    def _sampled(self) -> dict[int, list[tuple[int, int, int]]]:
        """Map each step to the ``(walk, sample index, XOR mask)`` of the samples it replaces.

        Each sample is a size-one reservoir: it selects a uniformly random step from a walk of any
        length, and the same step from two walks as often as their lengths allow. The mask prevents
        samples from different steps from matching just because a character is common.
        """
        schedule = defaultdict(list)
        slots = np.arange(self.walks * self.samples)
        steps = np.zeros(len(slots), np.int64)
        while len(slots):
            draws = self._random(1, slots * _MAX_STEPS + steps)
            for step, slot, draw in zip(steps.tolist(), slots.tolist(), draws.tolist()):
                schedule[step].append(
                    (*divmod(slot, self.samples), draw % _ALPHABET_SIZE)
                )
            steps = (steps + 1) * (2.0**64 / (draws + 1.0))
            slots = slots[steps < _MAX_STEPS]
            steps = steps[steps < _MAX_STEPS].astype(np.int64)
        return schedule


def fingerprint_texts(
    documents: DataFrame,
    compare_with: Mapping[str, Column | str] | None = None,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Add a hexadecimal ``fingerprint`` of each full text and compare it with other text columns.

    For each name in ``compare_with``, adds ``<name>_fingerprint``, ``near_<name>`` (fraction of
    matching samples), ``<name>_bands`` (number of matching bands) and ``<name>_edits`` (the edit
    distance if a band matches and the texts are verified as similar, otherwise null).

    Identical texts have equal fingerprints and similarity 1. Null and empty texts yield all zeros.
    """
    other_columns = dict(compare_with or {})
    fields_template = (
        "{0}_fingerprint string, near_{0} double, {0}_bands int, {0}_edits long"
    )
    schema = ", ".join(
        ["fingerprint string", *map(fields_template.format, other_columns)]
    )
    compare_udf = make_batch_udf(
        partial(_compare, embedding, list(other_columns)), schema, 8 << 20
    )
    texts = F.struct(*map(valid_text_bytes, ["text", *other_columns.values()]))
    return with_struct_fields(documents, compare_udf(texts))


def similar_documents(
    documents: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    block_size: int = 256,
) -> DataFrame:
    """Cluster documents that share a band and are within the embedding's edit distance threshold.

    Adds ``component_id`` (the minimum ``doc_id`` in the connected component) and ``kept`` (whether
    the row has that ID). There are no false positives, but a similar pair may share no band; more
    walks and bands improve recall. Rows with null or empty text or a null ``doc_id`` are never
    linked. Rows that share a ``doc_id`` are each compared using their own text.
    """
    similarity = _Banding(embedding)
    content_hash = F.when(F.col("text") != "", F.unhex(F.sha2("text", 256)))
    sketch = make_batch_udf(similarity.sketches, "binary", 16 << 20)(valid_text_bytes())
    nodes = linking.distinct_nodes(
        documents.select(
            *address_columns(), content_hash.alias("content"), sketch.alias("sketch")
        )
    )
    keys = make_batch_udf(similarity.posting_keys, "array<long>", 1 << 20)("sketch")
    postings = nodes.select(
        "node", F.explode_outer(keys).alias("key"), F.lit(0).alias("oddness")
    )
    components = linking.assign_components(
        documents, nodes, postings, similarity, block_size
    )
    temp_columns = content_col, component_col = temp_column_name(), temp_column_name()
    joined = documents.join(
        components.toDF(*temp_columns), content_hash == F.col(content_col), "left"
    )
    return linking.with_dedup_columns(joined, component_col).drop(*temp_columns)


@dataclass(frozen=True)
class _Banding:
    embedding: EditEmbedding

    def sketches(self, texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in self.embedding.fingerprints(texts)])

    def posting_keys(self, sketches: pa.Array) -> pa.ListArray:
        keys = self._keys(Texts.of(sketches))
        return make_list_array(keys.ravel(), np.full(len(keys), self.embedding.bands))

    def screen(
        self, sketches: Texts, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        has_matching_band = np.zeros(len(left), bool)
        for keys in self._keys(sketches).T:
            has_matching_band |= keys[left] == keys[right]
        return np.flatnonzero(has_matching_band)

    def confirmer(self, texts: pa.Array) -> Callable[[int, int], bool]:
        texts, edit_distance = texts.to_pylist(), self.embedding.verified_edits
        return lambda left, right: edit_distance(texts[left], texts[right]) is not None

    def _keys(self, sketches: Texts) -> np.ndarray:
        return self.embedding.band_keys(sketches.data.reshape(len(sketches), -1))


def _compare(
    embedding: EditEmbedding, names: list[str], rows: pa.StructArray
) -> pa.StructArray:
    text_ids, texts = dictionary_encode_strings(pa.concat_arrays(rows.flatten()))
    base_ids, *other_columns = text_ids.reshape(-1, len(rows))
    fingerprints = embedding.fingerprints(texts)
    keys = embedding.band_keys(fingerprints)
    hex_fingerprints = pa.array([row.tobytes().hex() for row in fingerprints])

    fields = {"fingerprint": hex_fingerprints.take(base_ids)}
    for name, other_ids in zip(names, other_columns):
        matching_bands = (keys[base_ids] == keys[other_ids]).sum(axis=1)
        fields[f"{name}_fingerprint"] = hex_fingerprints.take(other_ids)
        fields[f"near_{name}"] = (
            fingerprints[base_ids] == fingerprints[other_ids]
        ).mean(axis=1)
        fields[f"{name}_bands"] = matching_bands
        fields[f"{name}_edits"] = [
            (
                embedding.verified_edits(texts[left].as_py(), texts[right].as_py())
                if n_bands
                else None
            )
            for left, right, n_bands in zip(base_ids, other_ids, matching_bands)
        ]
    return make_struct_array(**fields)


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), "<i4")
