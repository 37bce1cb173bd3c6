"""Vectorized word splitting and hashing for batches of texts, using flat arrays instead of per-word Python loops."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
NOT_NEWLINE = byte_class(set(range(256)) - set(b"\n"))
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and ``len(texts) + 1`` boundary offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    if not len(offsets):
        return pa.array([], pa.large_binary())
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_distinct_chunks(
    data: bytes, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the output of ``flatten_to_bytes`` into chunks at ``text_offsets`` and ``split_offsets``.

    Returns the distinct chunks, each chunk's dictionary index, and the number of chunks before each text offset.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[split_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    encoded = split_bytes(data, split_offsets).dictionary_encode()
    return (
        to_object_array(encoded.dictionary),
        encoded.indices.to_numpy(),
        np.searchsorted(split_offsets, text_offsets),
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings or bytes. This is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def hash_values(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def mark_spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


class WordBatch:
    """The words in ``texts``, indexed across the whole batch. A word is a maximal run of bytes in ``word_class``.

    Text ``t`` spans the word indices ``[first[t], first[t + 1])``. ``word_class`` must exclude the newline byte.
    """

    def __init__(self, texts: pa.Array, word_class: bytes = NOT_SPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        self.data, self.bounds = flatten_to_bytes(terminated_texts)
        self._edges = np.flatnonzero(np.diff(self._marks(word_class), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def _marks(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(class_table), bool)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def values(self) -> pa.Array:
        return split_bytes(self.data, self._edges).take(
            np.arange(0, len(self._edges), 2)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def codes(self) -> np.ndarray:
        """Dictionary codes of the words, collision-free but only comparable within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit hashes of the words, stable across batches."""
        return hash_values(to_object_array(self._encoded.dictionary))[self.codes]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        num_candidates = max(len(self) - length + 1, 0)
        return np.flatnonzero(
            self.text_of[:num_candidates] == self.text_of[length - 1 :]
        )

    def window_hashes(self, offsets: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each window spanning the ascending ``offsets``, and a hash of its words at those offsets."""
        offsets = list(offsets)
        hashes = np.zeros(max(len(self) - offsets[-1], 0), np.uint64)
        for offset in offsets:
            hashes += self.hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        starts = self.window_starts(offsets[-1] + 1)
        return starts, hashes[starts].view(np.int64)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words of each text."""
        return np.diff(prefix_sums(word_values)[self.first])

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class`` table, which must exclude the newline byte."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self._marks(class_table)), self.bounds)
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if it is given."""
        offsets = self.first if mask is None else prefix_sums(mask)[self.first]
        word_lists = pa.LargeListArray.from_arrays(
            offsets, self.values if mask is None else self.values.filter(mask)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        )
