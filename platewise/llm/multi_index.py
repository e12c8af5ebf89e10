"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky 2012).

Each half of a vector is quantised with its own codebook, so two small codebooks define a fine grid of
cells. A query probes cells in order of summed distance until it has enough candidates, which are then
reranked by exact distance. The candidate count is calibrated against a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import assign_block
from platewise.llm.batches import sizes_to_offsets, concat_ranges
from platewise.llm.rows import store
from platewise.operators.joins import join_dimension
from platewise.operators.ranking import top_per_group

MAX_CENTROIDS = 512

_ENTRIES_PER_CELL = 4
_SAMPLE_PER_CENTROID = 16
_ROWS_PER_BATCH = 1024
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return (
        flat.to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), len(flat) // max(len(vectors), 1))
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, k: int, tolerance: float = 1e-3) -> np.ndarray:
    """Run Lloyd's algorithm from the first ``k`` points until the relative error reduction is below ``tolerance``."""
    centroids, prev_error = points[:k].copy(), np.inf
    while True:
        labels = _nearest_centroids(points, centroids)
        error = ((points - centroids[labels]) ** 2).sum()
        if not error < (1 - tolerance) * prev_error:
            return centroids
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=k)
        prev_error = error
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]


class Codebooks(NamedTuple):
    """Centroids for each half of a vector. Cell ``i * len(back) + j`` pairs ``front[i]`` with ``back[j]``."""

    front: np.ndarray
    back: np.ndarray

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.front.shape[1]], axis=1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front_codes, back_codes = map(_nearest_centroids, self._halves(vectors), self)
        return front_codes * len(self.back) + back_codes

    def distances(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of a vector to that half's centroids."""
        return [
            distances[0]
            for distances in map(_squared_distances, self._halves(vector[None]), self)
        ]

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Yield every cell in order of summed distance. The heap holds only the frontier of the sorted grid."""
        distances = self.distances(vector)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )


class MultiIndex(NamedTuple):
    """An inverted multi-index with materialised ``entries`` (``vec_id, vector, cell``) and per-cell entry counts."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimension: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        vectors.filter(F.size("vector") == dimension)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        vectors.select("vec_id", "vector")
        .orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id")
        .limit(size)
        .toArrow()
    )


def build_index(vectors: DataFrame, sample_size: int = 8_192) -> MultiIndex:
    """Build an index over rows of ``vec_id`` and ``embedding``, training the codebooks on ``sample_size`` rows.

    Rows are skipped if their id is null, or if their vector is null, zero, not of the most common
    dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping the smallest
    vector. Empty input produces an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    deduplicated = store(_deduplicate_vectors(valid_vectors, dimension))
    sample = _to_matrix(_sample_vectors(deduplicated, sample_size, seed=1)["vector"])
    n_centroids = min(
        math.isqrt(deduplicated.count() // _ENTRIES_PER_CELL),
        len(sample) // _SAMPLE_PER_CENTROID,
        MAX_CENTROIDS,
    )
    halves = np.split(sample, [dimension // 2], axis=1)
    codebooks = Codebooks(
        *(_k_means(half, max(1, n_centroids)) if len(half) else half for half in halves)
    )

    @F.arrow_udf("bigint")
    def assign_cell(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(batch)))

    entries = store(deduplicated.withColumn("cell", assign_cell("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.front) * len(codebooks.back), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes, dimension)


class _IndexBlock:
    """An in-memory block of index entries, sorted by cell."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("cell")
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._vectors = _to_matrix(entries["vector"])

    def rows_in(self, cells: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._cells, cells)
        return concat_ranges(
            starts, np.searchsorted(self._cells, cells, "right") - starts
        )

    def nearest(
        self, queries: pa.Table, candidate_rows: Iterator[np.ndarray], k: int
    ) -> pa.Table:
        """Return each query's ``k`` nearest candidates by exact distance, excluding itself and breaking ties by id."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_id, vector, rows in zip(
            queries["vec_id"].to_numpy(), _to_matrix(queries["vector"]), candidate_rows
        ):
            if len(rows := rows[self._ids[rows] != query_id]):
                scores = np.sqrt(((self._vectors[rows] - vector) ** 2).sum(axis=1))
                shortlist = np.flatnonzero(
                    scores <= np.partition(scores, min(k, len(rows)) - 1)[:k].max()
                )
                top_k = shortlist[
                    np.lexsort((self._ids[rows[shortlist]], scores[shortlist]))[:k]
                ]
                results.append(
                    (np.full(len(top_k), query_id), rows[top_k], scores[top_k])
                )
        query_ids, rows, scores = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[rows],
                "score": scores,
                "cell": self._cells[rows],
            }
        )


def _rank_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(neighbours, "query_id", ["score", "vec_id"], k)
    return top_k.selectExpr("query_id", "int(place) AS rank", "vec_id", "score", "cell")


def calibrate_candidate_count(
    index: MultiIndex, k: int = 10, recall: float = 0.97, n_queries: int = 200
) -> int:
    """Estimate how many candidates a query needs to reach the target ``recall`` at ``k``.

    Samples ``n_queries`` index entries as queries and computes their ground truth with a full scan.
    """
    queries = _sample_vectors(index.entries, n_queries, seed=2)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_rows = iter([np.arange(len(batch))] * len(queries))
            yield from _IndexBlock(pa.table(batch)).nearest(
                queries, all_rows, k
            ).to_batches()

    ground_truth = _rank_neighbours(
        index.entries.mapInArrow(brute_force_search, _NEIGHBOURS_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    required_counts = [0]
    for query_id, vector in zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries["vector"])
    ):
        distances = np.add.outer(*index.codebooks.distances(vector)).ravel()
        required_counts += [
            index.cell_sizes @ (distances < distances[cell]) + 1
            for cell in cells[query_ids == query_id]
        ]
    return max(k + 1, int(np.quantile(required_counts, recall, method="higher")))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    candidates: int | None = None,
    block_rows: int = 4_096,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``vec_id, embedding`` row, excluding its own id.

    Returns ``query_id, rank, vec_id`` and the exact Euclidean distance as ``score``; ties go to the
    smaller id. A query probes whole cells until it has ``candidates`` entries, which defaults to the
    result of ``calibrate_candidate_count``. Queries are filtered and deduplicated as in ``build_index``.

    Entries are ordered by cell and split into shards of ``block_rows``, so a large cell spans several.
    A query is routed only to the shards of its cells, and a shard processes queries in batches of ``block_rows``.
    """
    candidates, codebooks = (
        candidates or calibrate_candidate_count(index, k),
        index.codebooks,
    )
    cell_offsets = index.entries.sparkSession.sparkContext.broadcast(
        sizes_to_offsets(index.cell_sizes)
    )

    @F.arrow_udf("bigint")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        start = cell_offsets.value[cells.to_numpy()]
        end = cell_offsets.value[cells.to_numpy() + 1]
        return pa.array((start + hashes.to_numpy() % (end - start)) // block_rows)

    def plan_probes(
        vector: np.ndarray, cell_sizes: list[int]
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the shards to route a query to and the cells to probe in each."""
        cells, remaining = [], candidates
        for cell in codebooks.walk(vector):
            if cell_sizes[cell]:
                cells.append(cell)
                if (remaining := remaining - cell_sizes[cell]) <= 0:
                    break
        cells = np.sort(cells)
        first = cell_offsets.value[cells] // block_rows
        last = (cell_offsets.value[cells + 1] - 1) // block_rows
        shards, counts = np.unique(
            concat_ranges(first, last - first + 1), return_counts=True
        )
        return shards, pa.ListArray.from_arrays(
            sizes_to_offsets(counts),
            np.repeat(cells, last - first + 1).astype(np.int32),
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = np.diff(cell_offsets.value).tolist()
        for batch in batches:
            for row, vector in enumerate(_to_matrix(batch["vector"])):
                shards, cells = plan_probes(vector, cell_sizes)
                yield batch.take([row] * len(shards)).append_column(
                    "shard", shards
                ).append_column("cells", cells)

    def rerank(query_batch: pa.Table, entries: pa.Table) -> pa.Table:
        block = _IndexBlock(entries)
        return block.nearest(
            query_batch,
            (block.rows_in(cells.values.to_numpy()) for cells in query_batch["cells"]),
            k,
        )

    valid_queries = _deduplicate_vectors(
        _filter_valid_vectors(queries), index.dimension
    )
    probes = store(
        valid_queries.mapInArrow(
            route_queries,
            f"{valid_queries.schema.toDDL()}, shard bigint, cells array<int>",
        )
    )
    salt_counts = store(
        probes.groupBy("shard")
        .count()
        .withColumn("lanes", F.ceil(F.col("count") / block_rows))
    )
    salted = join_dimension(probes, salt_counts, "shard", rows="count").withColumn(
        "lane", assign_block("vec_id", F.col("lanes"))
    )
    shards = index.entries.withColumn(
        "shard", assign_shard("cell", F.xxhash64("vec_id"))
    ).join(salt_counts, "shard")
    replicas = shards.selectExpr(
        "vec_id", "vector", "cell", "shard", "explode(sequence(0, lanes - 1)) AS lane"
    )
    neighbours = (
        salted.groupBy("shard", "lane")
        .cogroup(replicas.groupBy("shard", "lane"))
        .applyInArrow(rerank, _NEIGHBOURS_SCHEMA)
    )
    return _rank_neighbours(neighbours, k).drop("cell")
