"""Dictionary encoding of the words in a text batch, so expensive work runs once per distinct word."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from platewise.llm.batches import (
    TextBuffer,
    to_binary_array,
    sizes_to_offsets,
    row_slices,
    segment_sums,
)

# Larger batches have more repeated words, which makes dictionary encoding more effective.
ENCODING_BATCH_BYTES = 16 * 2**20

# The UTF-8 lead byte of every whitespace character.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_COPY = 2**17


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, each with its leading space, and the word count of each text."""
    data, offsets = TextBuffer.of(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 32)
    is_boundary[spaces[~_IS_SPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


class DictionaryEncodedWords(NamedTuple):
    """Texts stored as indices into the ``distinct`` words. Text ``i`` is ``codes[offsets[i] : offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Dictionary-encode the texts, splitting before spaces followed by non-whitespace. Nulls count as empty."""
        chunks, counts = zip(
            *(_split_words(texts[rows]) for rows in row_slices(texts) or [slice(0)])
        )
        words = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        del chunks
        # Arrow would otherwise retain the hash table's memory, even after the worker moves on to other jobs.
        pa.default_memory_pool().release_unused()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            sizes_to_offsets(np.concatenate(counts)),
        )

    def replaced(self, ids_by_word: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list in ``ids_by_word``, returning the flattened ids and per-text offsets."""
        lengths = ids_by_word.value_lengths().to_numpy().astype(np.int32)
        offsets = sizes_to_offsets(
            segment_sums(lengths[self.codes], self.offsets, np.int32)
        )
        ids = np.empty(offsets[-1], ids_by_word.values.to_numpy().dtype)
        n_written = 0
        for start in range(0, len(self.codes), _WORDS_PER_COPY):
            chunk = (
                ids_by_word.take(self.codes[start : start + _WORDS_PER_COPY])
                .flatten()
                .to_numpy()
            )
            ids[n_written : n_written + len(chunk)] = chunk
            n_written += len(chunk)
        return ids, offsets
