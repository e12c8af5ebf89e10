"""Views of Arrow text batches as NumPy arrays of bytes, words and hashes, for use inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task works on at once. Its arrays take some twenty times as much.
SLICE_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def row_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> list[slice]:
    """Consecutive stretches of rows with about ``most_bytes`` of text each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.unique(sizes_to_offsets(sizes)[:-1] // most_bytes, return_index=True)[1]
    return [
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into the ``row_slices`` of their ``text`` column. Freed memory is handed back at the end."""
    for batch in batches:
        yield from (batch[rows] for rows in row_slices(batch["text"], most_bytes))
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, and last where they all end."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` over both arrays."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run, which depends on that run alone."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of ``values``, without copying them."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_hash_keys(count: int, seed: int = 0) -> np.ndarray:
    """Random unsigned 64-bit integers that are the same on every machine."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA + np.uint64(seed)
    )


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of the ``length`` elements from each position that has as many, by prefix doubling."""
    multiplier = generate_hash_keys(1, seed) | np.uint64(1)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * multiplier + hashes[step:])
        covered += step
    return hashes


class WordSpans(NamedTuple):
    """Byte ranges of the words of some texts. Text ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer(NamedTuple):
    """The UTF-8 bytes of some texts, end to end. Null is the empty text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            filled.offset : filled.offset + len(filled) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lower_ascii(self) -> Self:
        capital = self.data - np.uint8(ord("A")) < 26
        return self._replace(data=self.data + capital.view(np.uint8) * np.uint8(32))

    def words(self, kinds: np.ndarray | None = None) -> WordSpans:
        """Runs of bytes that are no ASCII white space or, given a kind for each byte value, of one kind above 0."""
        kind = (
            (self.data != 32) & (self.data - np.uint8(9) > 4)
            if kinds is None
            else kinds[self.data]
        )
        edge = np.ones(len(kind) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[self.offsets] = True
        inside = kind.astype(bool, copy=False)
        starts = np.flatnonzero(edge[:-1] & inside)
        return WordSpans(
            starts,
            np.flatnonzero(edge[1:] & inside) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def block(at: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            surplus_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (eight_from[at] << surplus_bits)
                + remaining.view(np.uint64) * _GOLDEN_GAMMA
            )

        sizes = words.ends - words.starts
        hashes = block(words.starts, sizes)
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        at = words.starts[word] + 8 * concat_ranges(1, further)
        hashes[long] += segment_sums(
            block(at, words.ends[word] - at), sizes_to_offsets(further), np.uint64
        )
        return hashes
