import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from platewise.llm.multi_index import (
    Codebooks,
    build_index,
    calibrate_candidate_count,
    search,
)
from platewise.llm.queries import nearest_embeddings
from tests.comparing import rows, table
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, pairs):
    return table(spark, "vec_id bigint, embedding array<float>", *pairs)


def brute_force_top_k(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_id]) ** 2).sum(axis=1)
        )
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbors += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbors


def recall(retrieved: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], *row[2:]) for row in retrieved}
        & {(row[0], *row[2:]) for row in ground_truth}
    ) / len(ground_truth)


def test_walk_visits_every_cell_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    vector = rng.normal(size=5)
    distances = [
        ((np.append(front, back) - vector) ** 2).sum()
        for front in codebooks.front
        for back in codebooks.back
    ]
    assert list(codebooks.walk(vector)) == np.argsort(distances).tolist()
    assert codebooks.cells(vector[None]) == [np.argmin(distances)]


def test_clustered_vectors_need_few_candidates(huge):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(60, 16))[rng.integers(60, size=6_000)]
        + rng.normal(0, 0.3, (6_000, 16))
    ).astype("f4")
    df = with_conflicting_columns(embeddings(huge, enumerate(vectors)))
    index = build_index(df, sample_size=1_000)
    n_candidates = calibrate_candidate_count(index)
    neighbors = rows(
        search(
            index, df.filter("vec_id % 20 = 0"), candidates=n_candidates, block_rows=200
        )
    )
    assert index.cell_sizes.sum() == len(vectors)
    assert n_candidates < len(vectors) / 10
    assert recall(neighbors, brute_force_top_k(vectors, range(0, 6_000, 20))) >= 0.93


def test_splits_skewed_cell_and_breaks_ties_by_lowest_id(huge):
    vectors = np.random.default_rng(2).normal(size=(300, 5)).astype("f4")
    vectors[::3] = vectors[0]
    df = embeddings(huge, enumerate(vectors))
    neighbors = search(build_index(df), df.filter("vec_id % 3 = 0"), block_rows=16)
    assert rows(neighbors) == brute_force_top_k(vectors, range(0, 300, 3))


def test_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    df = embeddings(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    neighbors = search(build_index(df), df.filter("vec_id NOT IN (2, 3)"))
    assert rows(neighbors) == [(1, 1, 3, 1.0), (1, 2, 2, 5.0)]


@pytest.mark.parametrize("pairs", [[], [(0, None)], [(0, [2.0])]])
def test_returns_no_rows_when_no_neighbors_exist(spark, pairs):
    df = embeddings(spark, pairs)
    assert rows(search(build_index(df), df)) == []


def test_recall_on_sample_data(spark, sample_folder):
    embeddings_table = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    assert embeddings_table["vec_id"].to_pylist() == list(range(len(vectors)))
    ground_truth = brute_force_top_k(vectors, range(0, len(vectors), 100))
    assert recall(rows(nearest_embeddings(spark, sample_folder)), ground_truth) >= 0.9
