"""Executor-side helpers for the corpus operators: size-bounded text chunking, vectorized tokenization and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays take roughly 50 times the size of the text, so this keeps a worker within about 100 MB.
CHUNK_BYTES = 2**21

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this length use a vectorized hash, eight bytes at a time. The few longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices whose total ``text`` size exceeds ``chunk_bytes`` by at most one text."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // chunk_bytes
        for start, stop in pairwise([*run_starts(chunk_ids), batch.num_rows]):
            yield batch.slice(start, stop - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated sequences, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and the position within that sequence for each element of concatenated sequences."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and the strings' offsets into them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words:
    """Whitespace-delimited words of one or more non-null texts, indexed consecutively across texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and the words of text ``t`` start at index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        # The padding separates adjacent texts and keeps an eight-byte read from any offset in a word in bounds.
        self.data, text_starts = get_string_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_BASE
        pending = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


class PhraseHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of consecutive words in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent, signed 64-bit hash of each word span ``[start, end)``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)
