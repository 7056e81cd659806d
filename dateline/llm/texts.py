"""Batches of texts and their words as flat arrays, for work inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dateline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


@dataclass(frozen=True)
class Texts:
    """Byte strings in one buffer; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """The strings of an Arrow column; a null is an empty string."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """Bytes per text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """The same strings as a binary column, without a copy."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def among(self, characters: bytes) -> np.ndarray:
        """A mask of the bytes that are one of ``characters``."""
        table = bytes(value in characters for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def continuation_bytes(self) -> np.ndarray:
        """A mask of the bytes that do not begin a UTF-8 character."""
        return self.data & 0xC0 == 0x80

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The code points of all the texts, and the texts' offsets among them."""
        wide = self.data.tobytes().decode().encode("utf-32-le")
        lengths = self.lengths - self.count(self.continuation_bytes())
        return np.frombuffer(wide, "<u4"), lengths_to_offsets(lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask holds."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of masked bytes inside one text."""
        inside = np.concatenate([[False], mask, [False]])
        before, after = inside[:-1], inside[1:]
        edge = before != after
        edge[self.offsets] = True
        return np.flatnonzero(edge & after), np.flatnonzero(edge & before)


class Words:
    """The words of a batch: maximal runs of anything but space and the codes 9 to 13.

    ``starts`` and ``ends`` are byte positions in the batch, ``counts`` the words per text, and
    ``offsets`` the number of each text's first word.
    """

    def __init__(self, texts: Texts):
        self.texts = texts
        self._in_word = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        self.starts, self.ends = texts.spans(self._in_word)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return lengths_to_segment_ids(self.counts)

    def to_arrow(self) -> pa.Array:
        """All words as a binary column."""
        letters = self.texts.data[self._in_word]
        return Texts(letters, lengths_to_offsets(self.ends - self.starts)).to_arrow()

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number among the distinct words of the batch, and those words."""
        return dictionary_encode_strings(self.to_arrow())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch."""
        numbers, distinct = self.numbered()
        digests = map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(distinct))[numbers]

    def window_counts(self, width: int) -> np.ndarray:
        """How many windows of ``width`` consecutive words each text has."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """The first word of each of those windows."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def joined(self, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Strings of ``counts`` of the chosen words each, with one space between words."""
        lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), self.to_arrow().take(chosen)
        )
        return pc.binary_join(lists, pa.scalar(b" ", pa.large_binary()))


def dictionary_encode_strings(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each string's number among the distinct strings, and those strings."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary
