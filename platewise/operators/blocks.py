"""Task-sized blocks of sparse vectors, compressed so that Spark can store and transfer them cheaply."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Schema of a compressed block, serialized as one row per chunk.
PIECES_SCHEMA = "piece int, data binary"

# Spark sizes batches by row count, so small chunks keep batches small.
_PIECE_BYTES = 2**10

_ENTRIES_PER_BATCH = 2**17

# Rescales the weights of each vector in a block, independently of the other vectors.
Scaling = Callable[["Block"], "Block"]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = np.repeat(starts - lengths.cumsum() + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def runs(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose costs each sum to approximately ``budget``."""
    starts = np.flatnonzero(np.diff(costs.cumsum() // budget, prepend=-1))
    return zip(starts, [*starts[1:], len(costs)])


def _dictionary_encode(
    values: pa.ChunkedArray | np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    chunked = pa.chunked_array([values]) if isinstance(values, np.ndarray) else values
    encoded = pc.dictionary_encode(chunked).combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Block:
    """Sparse vectors in a CSR-like layout, sorted by ``ids``.

    ``lengths`` holds each vector's entry count. An entry is a ``term`` index into ``terms`` and a ``weight``.
    """

    ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    term: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, segments: pa.Table) -> "Block":
        """Build a block from rows of ``id``, ``terms`` and ``weights``. A vector may span multiple rows."""
        order = pc.sort_indices(segments["id"]).to_numpy()
        ids, id_codes = _dictionary_encode(segments["id"].take(order))
        sizes = pc.list_value_length(segments["terms"]).to_numpy().astype(np.int64)
        entry_indices = concat_ranges((sizes.cumsum() - sizes)[order], sizes[order])
        terms, term_codes = _dictionary_encode(pc.list_flatten(segments["terms"]))
        lengths = np.bincount(id_codes, sizes[order]).astype(np.int64)
        return cls(
            ids,
            lengths,
            terms,
            term_codes[entry_indices],
            pc.list_flatten(segments["weights"]).to_numpy()[entry_indices],
        )

    @classmethod
    def merged(cls, blocks: Iterable["Block"]) -> "Block":
        """Merge blocks into one. A vector's entries may be spread across several input blocks."""
        blocks = list(blocks)
        all_ids = pa.chunked_array([block.ids for block in blocks])
        order = pc.sort_indices(all_ids).to_numpy()
        ids, id_codes = _dictionary_encode(all_ids.take(order))
        terms, code_map = _dictionary_encode(
            pa.chunked_array([block.terms for block in blocks])
        )
        sizes = np.concatenate([block.lengths for block in blocks])[order]
        starts = np.empty_like(sizes)
        term_codes = np.empty(sizes.sum(), np.int32)
        weights = np.empty(sizes.sum())
        starts[order] = sizes.cumsum() - sizes
        for block in blocks:
            entry_indices = concat_ranges(starts[: len(block.ids)], block.lengths)
            term_codes[entry_indices], weights[entry_indices] = (
                code_map[block.term],
                block.weight,
            )
            starts = starts[len(block.ids) :]
            code_map = code_map[len(block.terms) :]
        return cls(
            ids,
            np.bincount(id_codes, sizes).astype(np.int64),
            terms,
            term_codes,
            weights,
        )

    def starts(self) -> np.ndarray:
        """Return each vector's start offset, followed by the last vector's end offset."""
        return np.append(0, self.lengths.cumsum())

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> "Block":
        """Select the vectors at the given ascending indices, keeping only the terms they use."""
        if len(indices) == len(self.ids):
            return self
        lengths = self.lengths[indices]
        entry_indices = concat_ranges(self.starts()[indices], lengths)
        used_codes, term_codes = _dictionary_encode(self.term[entry_indices])
        return Block(
            self.ids.take(indices),
            lengths,
            self.terms.take(used_codes),
            term_codes,
            self.weight[entry_indices],
        )

    def between(self, start: int, stop: int) -> "Block":
        """Return a zero-copy slice of the vectors in ``[start, stop)``."""
        entry_slice = slice(*self.starts()[[start, stop]])
        lengths = self.lengths[start:stop]
        return Block(
            self.ids[start:stop],
            lengths,
            self.terms,
            self.term[entry_slice],
            self.weight[entry_slice],
        )

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each vector."""
        batches = starmap(self.between, runs(self.lengths, _ENTRIES_PER_BATCH))
        squared_norms = (
            np.bincount(batch.rows(), batch.weight**2, len(batch.ids))
            for batch in batches
        )
        return np.sqrt(np.concatenate([[], *squared_norms]))

    def at_unit_length(self) -> "Block":
        norms = self.norms()
        divisor = np.repeat(np.where(norms > 0, norms, 1), self.lengths)
        return replace(self, weight=np.divide(self.weight, divisor, out=divisor))

    def partly_at_length(
        self, target_norm: float, excluded_term_mask: np.ndarray
    ) -> "Block":
        """Scale each vector's non-excluded terms to ``target_norm``, leaving excluded terms unchanged."""
        is_excluded = excluded_term_mask[self.term]
        weights = (
            replace(self, weight=np.where(is_excluded, 0, self.weight))
            .at_unit_length()
            .weight
        )
        weights *= target_norm
        weights[is_excluded] = self.weight[is_excluded]
        return replace(self, weight=weights)

    def to_bytes(self) -> bytes:
        """Serialize and compress the block losslessly.

        Each term has few distinct weights, so dictionary-encoded (weight, term) pairs take a few bytes per entry.
        """
        weights, weight_codes = _dictionary_encode(self.weight)
        pairs, pair_codes = _dictionary_encode(
            weight_codes.astype(np.int64) << 32 | self.term
        )
        payload = (
            self.ids,
            self.lengths,
            self.terms,
            weights.to_numpy(),
            _to_byte_planes(pairs.to_numpy()),
            _to_byte_planes(pair_codes),
        )
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream:
            stream.write(pickle.dumps(payload))
        return sink.getvalue().to_pybytes()

    def pieces(self) -> pa.Table:
        data = self.to_bytes()
        chunks = [
            data[start : start + _PIECE_BYTES]
            for start in range(0, len(data), _PIECE_BYTES)
        ]
        return pa.table(
            {"piece": np.arange(len(chunks), dtype=np.int32), "data": chunks}
        )

    @classmethod
    def from_pieces(cls, pieces: pa.Table, scale_fn: Scaling | None = None) -> "Block":
        return cls.from_bytes(
            b"".join(
                pieces.select(["piece", "data"]).sort_by("piece")["data"].to_pylist()
            ),
            scale_fn,
        )

    @classmethod
    def from_bytes(cls, data: bytes, scale_fn: Scaling | None = None) -> "Block":
        """Deserialize a block, decoding and applying ``scale_fn`` in batches to avoid a second copy in memory."""
        stream = pa.CompressedInputStream(pa.BufferReader(data), "zstd")
        ids, lengths, terms, weights, pairs, code_planes = pickle.loads(stream.read())
        pairs = _from_byte_planes(pairs)
        n_entries = code_planes.shape[1]
        term_lookup = pairs.astype(np.int32)
        weight_lookup = weights[pairs >> 32]
        block = cls(
            ids, lengths, terms, np.empty(n_entries, np.int32), np.empty(n_entries)
        )
        offsets = block.starts()
        for start, stop in runs(lengths, _ENTRIES_PER_BATCH):
            batch = block.between(start, stop)
            pair_codes = _from_byte_planes(
                code_planes[:, offsets[start] : offsets[stop]]
            )
            batch.term[:], batch.weight[:] = term_lookup.take(
                pair_codes
            ), weight_lookup.take(pair_codes)
            if scale_fn:
                batch.weight[:] = scale_fn(batch).weight
        return block


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Byte-shuffle the values (all first bytes, then all second bytes, and so on) to improve compression."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return np.stack(list(planes), axis=1).view(f"i{len(planes)}").ravel()
