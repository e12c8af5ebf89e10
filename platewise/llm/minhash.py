"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham 2014)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from platewise.llm.batches import (
    TextBuffer,
    generate_hash_keys,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)

_SHINGLES_PER_BATCH = 2**16


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as 64-bit hashes, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    batch = TextBuffer.of(texts).lower_ascii()
    words = batch.words()
    n_words = np.diff(words.offsets)
    padded = np.insert(
        batch.hashes(words), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    counts = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    shingles = window_hashes(padded, shingle_size)[
        concat_ranges(sizes_to_offsets(n_words + shingle_size - 1)[:-1], counts)
    ]
    sorted_shingles = (
        np.sort(hashes) for hashes in np.split(shingles, sizes_to_offsets(counts)[1:-1])
    )
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]
        for hashes in sorted_shingles
    ]


def minhash_signatures(
    sets: list[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Compute one signature row per non-empty set, holding its minimum under each permutation.

    Each sample is hashed with its permutation's key, so samples from different permutations never match.
    """
    keys = generate_hash_keys(n_permutations, seed)
    multipliers = keys.astype(np.uint32) | np.uint32(1)
    samples = np.empty((n_permutations, len(sets)), np.uint32)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    # Process a few sets at a time so they stay in the CPU cache across all permutations.
    batch_starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // _SHINGLES_PER_BATCH, return_index=True
    )[1]
    for start, end in zip(batch_starts, [*batch_starts[1:], len(sets)]):
        values = np.concatenate(sets[start:end]).astype(np.uint32)
        offsets = sizes_to_offsets(sizes[start:end])[:-1]
        permuted = np.empty_like(values)
        for multiplier, min_hashes in zip(multipliers, samples):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted),
                offsets,
                out=min_hashes[start:end],
            )
    return mix64(samples.T + keys)


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold, LSH and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their ``words``-word shingle sets have a Jaccard similarity of at least
    ``percent``. With the defaults, the false negative rate (no matching band, or rejected by the sketch) is
    about 3 in a million at the threshold and 1 in 400 million at 85%. A lower threshold needs shorter bands.
    """

    words: int = 5
    percent: int = 80
    bands: int = 42
    band_samples: int = 6
    sketch_samples: int = 1024
    sketch_words: int = 32
    sketch_deviations: float = 5.5

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        signatures = minhash_signatures(sets, self.bands * self.band_samples, seed=1)
        return (
            signatures.reshape(len(sets), self.bands, self.band_samples)
            .sum(axis=2)
            .astype(np.int64)
        )

    def odd_sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a bitmap of 64-bit words per set, where each bit is the parity of the samples hashed to it.

        Shared samples cancel when two sketches are XORed, leaving a sketch of only the samples
        that differ. Precision therefore increases with the similarity of the sets.
        """
        n_bits = 64 * self.sketch_words
        bit_indices = (
            minhash_signatures(sets, self.sketch_samples, seed=2) % np.uint64(n_bits)
        ).astype(np.int64)
        parities = np.array(
            [
                np.packbits(np.bincount(row, minlength=n_bits) & 1)
                for row in bit_indices
            ],
            np.uint8,
        )
        return parities.reshape(len(sets), n_bits // 8).view(np.uint64)

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        n_bits = 64 * self.sketch_words
        return np.maximum(
            0,
            1
            + n_bits
            / (4 * self.sketch_samples)
            * np.log(np.maximum(1 - 2 * distances / n_bits, 1e-9)),
        )

    def most_odd_bits(self) -> int:
        """Return the maximum Hamming distance allowed for a candidate pair.

        This is ``sketch_deviations`` standard deviations above the expected distance at the threshold.
        """
        n_bits = 64 * self.sketch_words
        similarity = self.percent / 100
        n_differing = self.sketch_samples * (1 - similarity)
        parity_bias = math.exp(-4 * n_differing / n_bits)
        hashing_variance = (
            n_bits / 4 * (1 - parity_bias**2) - 2 * n_differing * parity_bias**2
        )
        sampling_variance = 4 * parity_bias**2 * n_differing * similarity
        return math.ceil(
            n_bits / 2 * (1 - parity_bias)
            + self.sketch_deviations * math.sqrt(hashing_variance + sampling_variance)
        )


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix between the left sketches (rows) and right sketches (columns)."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(left), 8):
        distances[start : start + 8] = np.bitwise_count(
            left[start : start + 8, None] ^ right
        ).sum(axis=2, dtype=np.int32)
    return distances
