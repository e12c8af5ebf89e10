"""Per-task kernels for one tile of the similarity matrix: multiply two blocks and filter the scores."""

import math
from collections.abc import Iterator
from copy import copy
from dataclasses import replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.operators.blocks import Block, concat_ranges, runs

# Row types in a tile's input: a chunk of left vectors, a chunk of right vectors, or one left id's listed partners.
LEFT, RIGHT, LISTED = 0, 1, 2

# One sparse scatter-add costs as much as this many bytes of products in a dense multiplication.
_SCATTER_COST = 1000
_DENSE_BYTES = 2**26

# Dense multiplication is fastest on large row batches, scatter-adds on small ones that fit in the CPU cache.
_BAND_CELLS = 2**21
_STRIP_CELLS = 2**17

# Top-k search processes this many vectors at a time to keep their dense matrix small.
_PANEL_VECTORS = 4096

# Scoring one pair individually costs as much as this many pairs in a full tile multiplication.
_PAIRS_PER_CHECK = 64

# Products and sums of weights in this range neither underflow nor overflow in float32.
_SINGLE_RANGE = 1e-15, 1e15

# The maxima of this many column groups give a lower bound on a row's top-k scores.
_COLUMN_SETS = 64

# Maximum and minimum number of term buckets (folds) used to compute upper bounds.
_MOST_FOLDS, _LEAST_FOLDS = 640, 64

# Upper-bound pruning pays off from this many right vectors. Its budget per row is _CANDIDATES_PER_MATCH * (k + 2).
_BOUNDED_WIDTH = 4096
_CANDIDATES_PER_MATCH = 8

# Looking up one term of a single pair costs as much as this many columns of a dense multiplication.
_PROBE_COST = 500

# Left indices, right indices and their scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Tile:
    """The pairwise dot products of a left and a right block.

    Each row of ``listed`` holds a left ``id`` and its ``partners``.
    ``carried`` holds search state shared across tiles with the same left vectors.
    """

    def __init__(
        self, left: Block, right: Block, listed: pa.Table, carried: dict | None = None
    ):
        self.carried = {} if carried is None else carried
        partners = listed["partners"].combine_chunks()
        row = pc.index_in(listed["id"], left.ids).take(pc.list_parent_indices(partners))
        tile_pairs = pa.table(
            {"row": row, "col": pc.index_in(partners.flatten(), right.ids)}
        ).drop_null()
        self.listed_row, self.listed_col = (
            column.to_numpy() for column in tile_pairs.sort_by("row").columns
        )
        self.height = len(left.ids)
        self.width = len(right.ids)

        # Encode both sides with the right block's dictionary, plus one code for all out-of-vocabulary terms.
        self.terms = right.terms
        self.n_codes = len(right.terms) + 1
        code_map = (
            pc.index_in(left.terms, right.terms).fill_null(len(right.terms)).to_numpy()
        )
        self.left = replace(left, terms=right.terms, term=code_map[left.term])
        self.right = right

    def of_rows(self, rows: np.ndarray, carried: dict) -> "Tile":
        """Return the subtile for the left vectors at ``rows``, which must be in ascending order."""
        tile = copy(self)
        left = self.left
        mask = np.isin(self.listed_row, rows)
        entries = concat_ranges(left.starts()[rows], left.lengths[rows])
        tile.left = Block(
            left.ids.take(rows),
            left.lengths[rows],
            left.terms,
            left.term[entries],
            left.weight[entries],
        )
        tile.listed_row, tile.listed_col = (
            np.searchsorted(rows, self.listed_row[mask]),
            self.listed_col[mask],
        )
        tile.height, tile.carried = len(rows), carried
        return tile

    def strips(self, count_terms: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row offset and dot products (shared term counts if ``count_terms``) of each small row batch.

        Listed pairs are masked with ``-inf``.
        """
        left, right = (
            (
                replace(block, weight=np.broadcast_to(1.0, len(block.weight)))
                if count_terms
                else block
            )
            for block in (self.left, self.right)
        )
        for offset, scores in _iter_score_batches(
            left, right, self.n_codes, self.listed_row, self.listed_col, np.float64
        ):
            for start, end in runs(np.full(len(scores), self.width), _STRIP_CELLS):
                yield offset + start, scores[start:end]


class _Postings:
    """An inverted index over a block. ``counts`` holds each term's number of entries, or 0 to exclude the term."""

    def __init__(self, block: Block, counts: np.ndarray, dtype: type):
        self._counts = counts
        self._starts = counts.cumsum() - counts
        self._wanted = counts > 0
        by_term = np.flatnonzero(self._wanted[block.term])
        by_term = np.sort(block.term[by_term].astype(np.int64) << 32 | by_term).astype(
            np.int32
        )
        # Most posting lists are short, so random access dominates. Interleave column and weight for cache locality.
        self._entries = np.empty(
            len(by_term), np.dtype([("col", np.int32), ("weight", dtype)], align=True)
        )
        self._entries["col"], self._entries["weight"] = (
            block.rows()[by_term],
            block.weight[by_term],
        )

    def add_products(self, batch: Block, scores: np.ndarray) -> None:
        """Add the indexed terms' products in place to ``scores``, which has one row per vector in ``batch``."""
        indexed = np.flatnonzero(self._wanted.take(batch.term))
        row_start = batch.rows()[indexed].astype(np.intp) * scores.shape[1]
        term = batch.term[indexed].astype(np.intp)
        weight = batch.weight[indexed].astype(scores.dtype)
        lengths = self._counts[term]
        starts = self._starts[term]
        flat_scores = scores.reshape(-1)
        for chunk in starmap(slice, runs(lengths, _STRIP_CELLS // 4)):
            posting = self._entries.take(concat_ranges(starts[chunk], lengths[chunk]))
            cell = np.repeat(row_start[chunk], lengths[chunk])
            product = np.repeat(weight[chunk], lengths[chunk])
            cell += posting["col"]
            product *= posting["weight"]
            # Prefetch these rows: a sequential read warms the cache far faster than the scatter-add would.
            flat_scores[
                row_start[chunk][0] : row_start[chunk][-1] + scores.shape[1]
            ].max()
            np.add.at(flat_scores, cell, product)


def _mask_excluded_pairs(
    scores: np.ndarray, offset: int, listed_row: np.ndarray, listed_col: np.ndarray
) -> None:
    in_batch = slice(
        *np.searchsorted(
            listed_row, np.array([offset, offset + len(scores)], listed_row.dtype)
        )
    )
    scores[listed_row[in_batch] - offset, listed_col[in_batch]] = -np.inf


def _iter_score_batches(
    left: Block,
    right: Block,
    n_codes: int,
    listed_row: np.ndarray,
    listed_col: np.ndarray,
    dtype: type,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and dot products of each large row batch. Listed pairs must be sorted by row.

    Terms shared by many pairs use one dense multiplication. The long tail uses posting lists,
    so the cost scales with the number of terms that pairs actually share.
    """
    height, width = len(left.ids), len(right.ids)
    if not height or not width:
        return
    left_counts, right_counts = (
        np.bincount(block.term, minlength=n_codes) for block in (left, right)
    )
    pair_counts = left_counts * right_counts
    itemsize = np.dtype(dtype).itemsize
    dense_terms = np.flatnonzero(
        pair_counts * _SCATTER_COST > height * width * itemsize
    )
    dense_terms = dense_terms[np.argsort(-pair_counts[dense_terms], kind="stable")][
        : _DENSE_BYTES // (width * itemsize)
    ]
    slots = np.full(n_codes, -1, np.int32)
    slots[dense_terms] = np.arange(len(dense_terms))
    right_counts[(slots >= 0) | (pair_counts == 0)] = 0

    is_dense = (slots >= 0)[right.term]
    dense_right = np.zeros((len(dense_terms), width), dtype)
    dense_right[slots[right.term[is_dense]], right.rows()[is_dense]] = right.weight[
        is_dense
    ]
    del is_dense
    postings = _Postings(right, right_counts, dtype)

    for start, end in runs(4 * left.lengths + width + len(dense_terms), _BAND_CELLS):
        batch = left.between(start, end)
        slot = slots.take(batch.term)
        dense_entries = np.flatnonzero(slot >= 0)
        dense_left = np.zeros((end - start, len(dense_terms)), dtype)
        dense_left[batch.rows()[dense_entries], slot[dense_entries]] = batch.weight[
            dense_entries
        ]
        scores = dense_left @ dense_right
        postings.add_products(batch, scores)
        _mask_excluded_pairs(scores, start, listed_row, listed_col)
        yield start, scores


def _approx_top_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's column-group maxima, which usually include its top ``k``. Narrow inputs are unchanged."""
    height, width = scores.shape
    n_groups = max(_COLUMN_SETS, 4 * k)
    return (
        scores[:, : width - width % n_groups].reshape(height, -1, n_groups).max(axis=1)
        if width >= 4 * n_groups
        else scores
    )


def _leading(
    row: np.ndarray, col: np.ndarray, score: np.ndarray, k: int, scale: float
) -> ScoredPairs:
    order = np.lexsort((col, -np.rint(score * scale), row))
    order = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < k]
    return row[order], col[order], score[order]


def _iter_float32_scores(tile: Tile) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the row offset, column offset and float32 scores of each submatrix, densifying the longer vectors."""
    sides = [(tile.left, tile.listed_row), (tile.right, tile.listed_col)]
    transposed = tile.left.lengths.mean() > tile.right.lengths.mean()
    (short, short_idx), (long, long_idx) = reversed(sides) if transposed else sides
    order = np.argsort(short_idx, kind="stable")
    short_idx = short_idx[order]
    long_idx = long_idx[order]
    boundaries = np.linspace(
        0, len(long.ids), math.ceil(len(long.ids) / _PANEL_VECTORS) + 1
    ).astype(int)
    for start, end in pairwise(boundaries.tolist()):
        mask = (long_idx >= start) & (long_idx < end)
        panel = long.between(start, end)
        for offset, scores in _iter_score_batches(
            short,
            panel,
            tile.n_codes,
            short_idx[mask],
            long_idx[mask] - start,
            np.float32,
        ):
            yield (start, offset, scores.T) if transposed else (offset, start, scores)


def _is_float32_safe(block: Block) -> bool:
    weight, (min_abs, max_abs) = block.weight, _SINGLE_RANGE
    return (
        max(weight.max(), -weight.min()) <= max_abs
        and not weight[(weight < min_abs) & (weight > -min_abs)].any()
    )


def _float32_error_bounds(tile: Tile) -> tuple[np.ndarray, np.ndarray] | None:
    """Return each row's float32 error bound and the lowest float32 result that a positive score can have.

    Returns None if the weights are unsafe for float32. The error in a sum of n products is at most
    n + 2 rounding errors, relative to the product of the two norms.
    """
    if not all(map(_is_float32_safe, (tile.left, tile.right))):
        return None
    n_roundings = np.minimum(tile.left.lengths, tile.right.lengths.max()) + 2
    max_error = (
        np.expm1(n_roundings * float(np.finfo(np.float32).eps))
        * tile.left.norms()
        * tile.right.norms().max()
    )
    has_negatives = min(tile.left.weight.min(), tile.right.weight.min()) < 0
    return max_error, -max_error if has_negatives else np.zeros(tile.height)


def _find_top_k_candidates(
    tile: Tile, k: int, scale: float
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return candidate pairs guaranteed to include each row's top ``k``, or None if scoring all pairs is cheaper.

    A pair is pruned only if ``k`` others, in this or an earlier tile, outscore it by more than both error bounds.
    """
    budget = tile.height * min(tile.width // _PAIRS_PER_CHECK, 16 * (k + 4))
    if (
        k * tile.height >= budget
        or "crowded" in tile.carried
        or not (error_bounds := _float32_error_bounds(tile))
    ):
        return None
    max_error, positive_cutoff = error_bounds
    top_scores = tile.carried.setdefault("reached", np.zeros((tile.height, k)))

    def get_threshold(rows: slice | np.ndarray) -> np.ndarray:
        return np.maximum(
            top_scores[rows, 0] - max_error[rows] - 2 / scale, positive_cutoff[rows]
        )

    candidates = []
    for row_offset, col_offset, scores in _iter_float32_scores(tile):
        rows = slice(row_offset, row_offset + len(scores))
        lower_bounds = np.hstack(
            [top_scores[rows], _approx_top_scores(scores, k) - max_error[rows, None]]
        )
        top_scores[rows] = np.partition(lower_bounds, -k, axis=1)[:, -k:]
        is_candidate = scores > get_threshold(rows).astype(np.float32)[:, None]
        layout = "C" if is_candidate.flags.c_contiguous else "F"
        row, col = np.unravel_index(
            np.flatnonzero(is_candidate.ravel(layout)), is_candidate.shape, layout
        )
        if (budget := budget - len(row)) < 0:
            tile.carried["crowded"] = True
            return None
        candidates.append((row + row_offset, col + col_offset, scores[row, col]))
    row, col, score = map(np.concatenate, zip(*candidates))
    above_threshold = score > get_threshold(row)
    return row[above_threshold], col[above_threshold]


def _best_of_all_pairs(tile: Tile, k: int, scale: float) -> Iterator[ScoredPairs]:
    if candidates := _find_top_k_candidates(tile, k, scale):
        yield _leading(*_positive_scores(tile, *candidates), k, scale)
        return
    k = min(k, tile.width)
    for offset, scores in tile.strips():
        threshold = np.maximum(
            np.partition(_approx_top_scores(scores, k), -k, axis=1)[:, -k] - 2 / scale,
            0,
        )
        row, col = np.divmod(np.flatnonzero(scores > threshold[:, None]), tile.width)
        yield _leading(row + offset, col, scores[row, col], k, scale)


def _term_totals(block: Block, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's entry count and sum of absolute weights."""
    counts = np.zeros(n_codes, np.int64)
    mass = np.zeros(n_codes)
    for batch in starmap(block.between, runs(block.lengths, 4 * _STRIP_CELLS)):
        term = batch.term.astype(np.intp)
        counts += np.bincount(term, minlength=n_codes)
        mass += np.bincount(term, abs(batch.weight), n_codes)
    return counts, mass


def _bucket_terms(tile: Tile, folds: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Return each term's bucket and the posting counts of rare, unbucketed terms, or None if bucketing saves little.

    The ``folds`` buckets get equal shares of the total weight, so the heaviest terms each get their own.
    """
    (left_counts, left_mass), (right_counts, right_mass) = (
        _term_totals(side, tile.n_codes) for side in (tile.left, tile.right)
    )
    cost = (
        left_counts
        * right_counts
        * (_SCATTER_COST / np.dtype(np.float32).itemsize / tile.height / tile.width)
    )
    if np.minimum(cost, 1).sum() < _MOST_FOLDS / 2:
        return None
    by_cost = np.argsort(cost)
    bucketed = by_cost[cost[by_cost].cumsum() > folds / 4]
    mass = np.sqrt(left_mass[bucketed] * right_mass[bucketed])
    by_mass = np.argsort(-mass)
    bucketed = bucketed[by_mass]
    mass = mass[by_mass] + _SINGLE_RANGE[0]
    remaining_mass = mass[::-1].cumsum()[::-1][:folds]
    share = np.minimum(
        mass / (remaining_mass / (folds - np.arange(len(remaining_mass)))).min(), 1
    )
    term_bucket = np.full(tile.n_codes, folds)
    term_bucket[bucketed], right_counts[bucketed] = (
        np.minimum(share.cumsum() - share / 2, folds - 1),
        0,
    )
    return term_bucket, right_counts * (left_counts > 0)


def _bucket_norms(block: Block, column: np.ndarray, folds: int) -> np.ndarray:
    """Return each vector's L2 norm within each bucket. ``column`` maps terms to buckets."""
    norms = np.empty((len(block.ids), folds), np.float32)
    for start, end in runs(block.lengths + folds, _STRIP_CELLS):
        batch = block.between(start, end)
        cell = column.take(batch.term) + batch.rows() * (folds + 1)
        squared_norms = np.bincount(cell, batch.weight**2, (end - start) * (folds + 1))
        norms[start:end] = np.sqrt(squared_norms.reshape(-1, folds + 1)[:, :folds])
    return norms


def _iter_upper_bounds(
    tile: Tile, folds: int, column: np.ndarray, posting_counts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Like ``_iter_score_batches``, but yield upper bounds from products of per-bucket norms (Cauchy-Schwarz)."""
    right_norms = _bucket_norms(tile.right, column, folds)
    postings = _Postings(tile.right, posting_counts, np.float32)
    for start, end in runs(4 * tile.left.lengths + tile.width + folds, 2 * _BAND_CELLS):
        batch = tile.left.between(start, end)
        bounds = _bucket_norms(batch, column, folds) @ right_norms.T
        postings.add_products(batch, bounds)
        _mask_excluded_pairs(bounds, start, tile.listed_row, tile.listed_col)
        yield start, bounds


def _candidates(
    bound_batches: Iterator[tuple[int, np.ndarray]], threshold: np.ndarray, k: int
) -> tuple[ScoredPairs, np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound exceeds their row's cutoff, the cutoffs, and the priority cutoffs.

    The cutoff is ``threshold`` unless that leaves too many candidates. Pairs whose bound reaches the
    priority cutoff should be scored first.
    """
    max_per_row = _CANDIDATES_PER_MATCH * (k + 2)
    candidates = []
    cutoff = threshold.copy()
    priority_cutoff = threshold.copy()
    for offset, bounds in bound_batches:
        rows = slice(offset, offset + len(bounds))
        is_candidate = bounds > cutoff[rows, None]
        if np.count_nonzero(is_candidate) > max_per_row * len(bounds) / 2:
            maxima = np.sort(_approx_top_scores(bounds, max_per_row), axis=1)
            cutoff[rows], priority_cutoff[rows] = (
                np.maximum(cutoff[rows], maxima[:, -max_per_row]),
                maxima[:, -k - 1],
            )
            is_candidate = bounds > cutoff[rows, None]
            if np.count_nonzero(is_candidate) > 2 * max_per_row * len(bounds):
                cutoff[rows], is_candidate[:] = np.inf, False
        row, col = np.divmod(np.flatnonzero(is_candidate), bounds.shape[1])
        candidates.append(
            ((row + offset).astype(np.int32), col.astype(np.int32), bounds[row, col])
        )
    return tuple(map(np.concatenate, zip(*candidates))), cutoff, priority_cutoff


def _merge_top_scores(
    reached: np.ndarray, row: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return each row's top k from ``reached`` and up to k new scores, which must be sorted by row."""
    new_scores = np.zeros_like(reached)
    new_scores[row, np.arange(len(row)) - np.searchsorted(row, row)] = score
    return np.sort(np.hstack([reached, new_scores]), axis=1)[:, reached.shape[1] :]


def _top_k_by_upper_bounds(
    tile: Tile, k: int, scale: float
) -> tuple[ScoredPairs, np.ndarray] | None:
    """Return the top ``k`` pairs of the rows resolved by upper-bound pruning, and the unresolved rows.

    Returns None if pruning is not worthwhile. A pair is pruned only if ``k`` exact scores, in this or an
    earlier tile, exceed its bound by more than the rounding error. Those scores rise from tile to tile,
    so later tiles can use looser bounds with fewer buckets.
    """
    if not tile.height or tile.width < max(
        _BOUNDED_WIDTH, _PAIRS_PER_CHECK * _CANDIDATES_PER_MATCH * k
    ):
        return None
    folds = tile.carried.get("folds", _MOST_FOLDS if k > 1 else _MOST_FOLDS // 2)
    if (
        not folds
        or not (bucketing := _bucket_terms(tile, folds))
        or not (error_bounds := _float32_error_bounds(tile))
    ):
        return None
    max_error, positive_cutoff = error_bounds
    prev_top_scores = tile.carried.get("reached", np.zeros((tile.height, k)))

    def get_threshold(reached: np.ndarray) -> np.ndarray:
        return np.maximum(
            reached[:, 0] - max_error - 2 / scale, positive_cutoff
        ).astype(np.float32)

    (row, col, bound), cutoff, priority_cutoff = _candidates(
        _iter_upper_bounds(tile, folds, *bucketing), get_threshold(prev_top_scores), k
    )
    is_priority = bound >= priority_cutoff[row]
    top_scores = prev_top_scores
    results = []
    n_probes = 0
    for pass_mask in (is_priority, ~is_priority):
        selected = np.flatnonzero(pass_mask & (bound > get_threshold(top_scores)[row]))
        n_probes += np.minimum(
            tile.left.lengths[row[selected]], tile.right.lengths[col[selected]]
        ).sum()
        pair_row, pair_col, score = _positive_scores(tile, row[selected], col[selected])
        mask = score >= top_scores[pair_row, 0] - 2 / scale
        pair_row, pair_col, score = _leading(
            pair_row[mask], pair_col[mask], score[mask], k, scale
        )
        results.append((pair_row, pair_col, score))
        top_scores = _merge_top_scores(top_scores, pair_row, score)

    unresolved = cutoff > get_threshold(top_scores)
    scoring_cost = (
        n_probes * _PROBE_COST / tile.height / tile.width
        + unresolved.mean() * 2 * _MOST_FOLDS
    )
    factor = np.clip((2 * scoring_cost / folds) ** (1 / 3), 2 / 3, 3 / 2) * (
        1 if "folds" in tile.carried else 3 / 4
    )
    disable_pruning = (
        unresolved.mean() > 1 / 2 and folds == _MOST_FOLDS and "folds" in tile.carried
    )
    tile.carried["folds"] = (
        0
        if disable_pruning
        else int(np.clip(folds * factor, _LEAST_FOLDS, _MOST_FOLDS))
    )
    tile.carried["reached"] = np.where(unresolved[:, None], prev_top_scores, top_scores)
    row, col, score = map(np.concatenate, zip(*results))
    mask = ~unresolved[row] & (score >= top_scores[row, 0] - 2 / scale)
    return _leading(row[mask], col[mask], score[mask], k, scale), np.flatnonzero(
        unresolved
    )


def best_per_row(tile: Tile, k: int, scale: float) -> Iterator[ScoredPairs]:
    """Yield each row's top ``k`` positive scores, or fewer if earlier tiles had higher ones.

    Ties after rounding at ``scale`` are broken by lowest id. All scores are float64.
    """
    if not (pruning_result := _top_k_by_upper_bounds(tile, k, scale)):
        yield from _best_of_all_pairs(tile, k, scale)
        return
    top_pairs, unresolved_rows = pruning_result
    yield top_pairs
    if len(unresolved_rows):
        subtile = tile.of_rows(
            unresolved_rows, {"reached": tile.carried["reached"][unresolved_rows]}
        )
        yield from (
            (unresolved_rows[row], col, score)
            for row, col, score in _best_of_all_pairs(subtile, k, scale)
        )
        tile.carried["reached"][unresolved_rows] = subtile.carried["reached"]


def at_least(tile: Tile, min_score: float, scale: float) -> Iterator[ScoredPairs]:
    """Yield all pairs with a positive score of at least ``min_score`` after rounding at ``scale``."""
    for offset, scores in tile.strips():
        row, col = np.divmod(
            np.flatnonzero(scores > max(min_score - 2 / scale, 0)), tile.width
        )
        is_match = np.rint(scores[row, col] * scale) >= round(min_score * scale)
        yield row[is_match] + offset, col[is_match], scores[
            row[is_match], col[is_match]
        ]


def with_shared_terms(
    tile: Tile, min_score: float, scale: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``at_least``, but also yield each pair's shared term count."""
    for (row, col, score), (offset, counts) in zip(
        at_least(tile, min_score, scale), tile.strips(count_terms=True)
    ):
        yield row, col, score, counts[row - offset, col].astype(np.int64)


def spanning_links(tile: Tile, min_score: float, scale: float) -> Iterator[ScoredPairs]:
    """Yield a spanning forest of the ``at_least`` pairs: the same connected components, about one edge per vector."""
    component = np.arange(tile.height + tile.width)
    for row, col, score in at_least(tile, min_score, scale):
        while (disconnected := component[row] != component[tile.height + col]).any():
            row = row[disconnected]
            col = col[disconnected]
            score = score[disconnected]
            min_root, max_root = np.sort(
                [component[row], component[tile.height + col]], axis=0
            )
            merged_roots, edge_idx = np.unique(max_root, return_index=True)
            component[merged_roots] = min_root[edge_idx]
            while (component[component] != component).any():
                component = component[component]
            yield row[edge_idx], col[edge_idx], score[edge_idx]


def _iter_pair_products(
    tile: Tile, row: np.ndarray, col: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of pair indices, term counts per pair, term codes and products (0 for unshared terms).

    Each pair's shorter vector is looked up in the longer one, and the longer vectors are densified in small batches.
    Vectors are read directly from their blocks, and those not in any pair are never accessed.
    """
    sides = [
        (tile.left, row, tile.left.starts()),
        (tile.right, col, tile.right.starts()),
    ]
    left_length, right_length = (block.lengths[indices] for block, indices, _ in sides)
    n_probes = np.minimum(left_length, right_length)
    dense = np.zeros(_BAND_CELLS // 2 + tile.n_codes)
    for side_mask in (left_length > right_length, left_length <= right_length):
        (longer, longer_idx, longer_starts), (shorter, shorter_idx, shorter_starts) = (
            sides
        )
        pairs = np.flatnonzero(side_mask & (n_probes > 0))
        pairs = pairs[np.argsort(longer_idx[pairs], kind="stable")]
        vector_idx, n_pairs = np.unique(longer_idx[pairs], return_counts=True)
        pair_starts = np.append(0, n_pairs.cumsum())
        dense_offsets = np.zeros(len(longer.ids), np.intp)
        for start, end in runs(
            tile.n_codes + 8 * longer.lengths[vector_idx], _BAND_CELLS // 2
        ):
            batch = vector_idx[start:end]
            batch_pairs = pairs[pair_starts[start] : pair_starts[end]]
            dense_offsets[batch] = np.arange(len(batch)) * tile.n_codes
            entries = concat_ranges(longer_starts[batch], longer.lengths[batch])
            cells = np.repeat(
                dense_offsets[batch], longer.lengths[batch]
            ) + longer.term.take(entries)
            dense[cells] = longer.weight.take(entries)
            for chunk_start, chunk_end in runs(
                n_probes[batch_pairs], _STRIP_CELLS // 4
            ):
                chunk_pairs = batch_pairs[chunk_start:chunk_end]
                lengths = n_probes[chunk_pairs]
                probes = concat_ranges(
                    shorter_starts[shorter_idx[chunk_pairs]], lengths
                )
                term = shorter.term.take(probes)
                cell = np.repeat(dense_offsets[longer_idx[chunk_pairs]], lengths)
                cell += term
                product = dense.take(cell)
                product *= shorter.weight.take(probes)
                yield chunk_pairs, lengths, term, product
            dense[cells] = 0
        sides.reverse()


def _positive_scores(tile: Tile, row: np.ndarray, col: np.ndarray) -> ScoredPairs:
    scores = np.zeros(len(row))
    for pairs, lengths, _, product in _iter_pair_products(tile, row, col):
        scores[pairs] = np.add.reduceat(product, lengths.cumsum() - lengths)
    return row[scores > 0], col[scores > 0], scores[scores > 0]


def listed_scores(tile: Tile) -> Iterator[ScoredPairs]:
    """Score only the listed pairs and yield those with a positive score."""
    yield _positive_scores(tile, tile.listed_row, tile.listed_col)


def _top_k_indices_with_ties(
    group: np.ndarray, score: np.ndarray, k: int, scale: float
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, plus any that may tie with the k-th at ``scale``."""
    order = np.lexsort((-score, group))
    group, score = group[order], score[order]
    kth = (
        np.minimum(
            np.searchsorted(group, group) + k, np.searchsorted(group, group, "right")
        )
        - 1
    )
    return order[score >= score[kth] - 2 / scale]


def listed_terms(tile: Tile, k: int | None, scale: float) -> Iterator[tuple]:
    """Yield each listed pair's per-term contributions and terms: the top ``k`` with ties, or all if ``k`` is None."""
    for pairs, lengths, term, product in _iter_pair_products(
        tile, tile.listed_row, tile.listed_col
    ):
        shared = np.flatnonzero(product != 0)
        pair = np.repeat(pairs, lengths)[shared]
        term = term[shared]
        product = product[shared]
        if k is not None:
            top_idx = _top_k_indices_with_ties(pair, product, k, scale)
            pair = pair[top_idx]
            term = term[top_idx]
            product = product[top_idx]
        yield tile.listed_row[pair], tile.listed_col[pair], product, tile.terms.take(
            term
        )
