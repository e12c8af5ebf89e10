"""Tests for TF-IDF and similarity search against brute-force and MLlib reference results."""

import math
import random
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from platewise import settings
from platewise.functions.hashing import assign_block
from platewise.functions.text import space_separated
from platewise.operators import matrix, routing, similarity, tile_math, tiles
from platewise.operators.blocks import Block
from platewise.operators.components import connected_components
from platewise.operators.documents import Documents
from platewise.operators.features import (
    fit_idf,
    term_frequency,
    tfidf,
    normalize_vectors,
    weigh,
)
from platewise.operators.recommend import (
    CANDIDATE_SEED,
    explain_matches,
    pruned_vectors,
    recommend,
)
from platewise.operators.sampling import sample_with_replacement
from platewise.operators.tiles import Packed, grid_shape
from platewise.plans.recommendations import recommendation_concentration
from platewise.session import estimated_bytes
from platewise.sources.scratch import current_scope, materialize, scratch_scope
from tests.comparing import physical_plan, rows, count_shuffled_rows, table

USERS = [
    "taco taco salsa food",
    "pizza pasta food",
    "taco pizza pizza salsa pasta food",
    "sushi food",
]
BUSINESSES = [
    "taco salsa salsa food",
    "pizza pasta food",
    "taco taco pizza salsa food",
    "pizza pasta food",
    "sushi food",
]

Vectors = dict[int, dict[int, float]]


def documents(spark, texts: list[str | None]) -> Documents:
    return Documents(table(spark, "id int, text string", *enumerate(texts, 1)))


def random_vectors(seed: int, n: int) -> Vectors:
    """Generate sparse vectors with common and rare terms.

    Includes scaled duplicates, near duplicates, a vector with a seed-specific term and a very long vector.
    """
    rng = random.Random(seed)
    vectors = {0: {term: rng.random() for term in range(300)}, 1: {-seed: 1.0}}
    for key in range(2, n):
        new_vector = {
            int(rng.paretovariate(0.5)) % 300: rng.randint(1, 4) / 2
            for _ in range(rng.randint(1, 12))
        }
        existing = vectors[rng.randrange(1, key)]
        vectors[key] = rng.choice(
            [
                new_vector,
                new_vector,
                {term: 3 * weight for term, weight in existing.items()},
                existing | {key: 1.0},
            ]
        )
    return vectors


def vectors_to_df(spark, vectors: Vectors):
    entries = [
        (key, term, weight)
        for key, vector in vectors.items()
        for term, weight in vector.items()
    ]
    return table(spark, "id bigint, term bigint, weight double", *entries)


def reference_cosines(left: Vectors, right: Vectors) -> dict[tuple[int, int], float]:
    return {
        (a, b): sum(x[term] * y[term] for term in x.keys() & y)
        / math.hypot(*x.values())
        / math.hypot(*y.values())
        for a, x in left.items()
        for b, y in right.items()
        if x.keys() & y
    }


def assert_scores(df, expected: dict) -> None:
    actual = rows(df, "left_id", "right_id", "score")
    assert [row[:2] for row in actual] == sorted(expected) != []
    np.testing.assert_allclose(
        [row[2] for row in actual], [expected[row[:2]] for row in actual]
    )


def reference_top_k(scores: dict, k: int) -> list[tuple]:
    ranked = {}
    for a, b in sorted(scores, key=lambda pair: (-round(scores[pair], 9), pair[1])):
        ranked.setdefault(a, []).append(b)
    return sorted(
        (a, rank, b)
        for a, right_ids in ranked.items()
        for rank, b in enumerate(right_ids[:k], 1)
    )


def reference_components(nodes, edges) -> list[tuple]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(labels.items())


@pytest.fixture(params=["one tile", "many tiles", "a vector too long for a tile"])
def tiled(request, spark):
    if request.param != "one tile":
        spark.conf.set(settings.TILE_VECTORS.name, 13)
    if "too long" in request.param:
        spark.conf.set(settings.TILE_ENTRIES.name, 200)
    return spark


def test_worked_example(spark):
    users, businesses = (
        weigh(term_frequency(documents(spark, texts))) for texts in (USERS, BUSINESSES)
    )
    best_matches = similarity.top_matches(users, businesses).withColumn(
        "score", F.round("score", 6)
    )
    assert rows(best_matches, "left_id", "right_id", "score") == [
        (1, 3, 0.967444),
        (2, 2, 0.967383),
        (3, 2, 0.70793),
    ]
    business_pairs = similarity.all_pairs_cosine(businesses).withColumn(
        "score", F.round("score", 6)
    )
    assert rows(business_pairs) == [
        (1, 3, 0.773955),
        (2, 3, 0.127788),
        (2, 4, 1.0),
        (3, 4, 0.127788),
    ]


@pytest.mark.parametrize("floor", [0, 2])
def test_idf_matches_mllib_and_counts_empty_documents(spark, floor):
    docs = documents(spark, [*BUSINESSES, "", None])
    tokenized = docs.texts.withColumn("terms", space_separated("text"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts").fit(tokenized)
    expected = (
        IDF(inputCol="counts", minDocFreq=floor)
        .fit(vectorizer.transform(tokenized))
        .idf
    )
    assert dict(
        rows(fit_idf(term_frequency(docs), floor), "term", "idf")
    ) == pytest.approx(dict(zip(vectorizer.vocabulary, expected)))


def test_profile_sampled_twice_counts_twice_in_idf(spark):
    def make_names(key: str, n: int):
        return table(
            spark, f"{key} int, name string", *((i, str(i)) for i in range(1, n + 1))
        )

    users = documents(spark, USERS).texts.toDF("user_id", "reviews")
    businesses = documents(spark, BUSINESSES * 3).texts.toDF("business_id", "reviews")
    sampled = rows(
        sample_with_replacement(businesses, "business_id", 0.8, CANDIDATE_SEED)
    )
    sampled_businesses = documents(spark, [text for _, text, _ in sampled]).texts.toDF(
        "business_id", "reviews"
    )
    actual = rows(
        recommend(
            users,
            businesses,
            make_names("business_id", 99),
            make_names("user_id", 4),
            fraction=0.8,
        )
    )
    expected = rows(
        recommend(
            users,
            sampled_businesses,
            make_names("business_id", 99),
            make_names("user_id", 4),
        )
    )
    assert any(draw == 2 for _, _, draw in sampled) and len(actual) == 3
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])


def test_term_counts_are_summed_on_hash_collision(spark):
    assert rows(term_frequency(documents(spark, USERS), num_features=1).rows) == [
        (1, 0, 4),
        (2, 0, 3),
        (3, 0, 6),
        (4, 0, 2),
    ]


def test_tfidf_reads_hot_terms_from_model_without_hot_key_scan(huge, monkeypatch):
    counts = term_frequency(documents(huge, BUSINESSES * 3)).stored()
    monkeypatch.delattr("platewise.operators.joins.hot_keys")
    assert tfidf(counts.rows, fit_idf(counts)).count() == 30


def test_triangular_tiling_scores_each_pair_once(tiled):
    vectors = random_vectors(17, 50)
    packed = Packed.of(vectors_to_df(tiled, vectors))
    expected = {
        (a, b): score
        for (a, b), score in reference_cosines(vectors, vectors).items()
        if a < b
    }
    assert_scores(similarity.all_pairs_cosine(packed), expected)
    replicas = tiles._partition_into_triangle(packed, 4)
    assert replicas.select("tile").distinct().count() == 10
    assert replicas.select("id", "tile", "role").distinct().count() == 5 * len(vectors)


def test_cross_cosine(tiled):
    left = random_vectors(1, 50)
    right = random_vectors(2, 30)
    scores = similarity.cross_cosine(
        vectors_to_df(tiled, left).repartition(5), vectors_to_df(tiled, right)
    )
    assert_scores(scores, reference_cosines(left, right))
    assert all(
        n == len(left[a].keys() & right[b])
        for a, b, n in rows(scores, "left_id", "right_id", "n_shared")
    )


def test_top_matches_within_cells_and_with_exclusions(tiled):
    left = random_vectors(3, 60)
    right = random_vectors(4, 45)
    scores = reference_cosines(left, right)
    excluded = set(random.Random(5).sample(sorted(scores), 300))
    left_cells = {(a, cell) for a in left for cell in range(3) if (a + cell) % 4 < 2}
    right_cells = {b: min(b % 5, 1) for b in right if b != 7}
    allowed = {
        (a, b): scores[a, b]
        for a, b in scores.keys() - excluded
        if (a, right_cells.get(b)) in left_cells
    }
    matches = similarity.top_matches(
        vectors_to_df(tiled, left),
        vectors_to_df(tiled, right),
        k=3,
        exclude=table(
            tiled,
            "left_id bigint, right_id bigint",
            *excluded,
            *excluded,
            (None, 1),
            (99, 99),
        ),
        within=[
            table(tiled, "id bigint, cell int", *cells)
            for cells in (left_cells, right_cells.items())
        ],
    )
    assert rows(matches, "left_id", "place", "right_id") == reference_top_k(allowed, 3)


def test_nearest_neighbours_excludes_self_matches(tiled):
    vectors = random_vectors(6, 50)
    scores = {
        (a, b): score
        for (a, b), score in reference_cosines(vectors, vectors).items()
        if a != b
    }
    df = vectors_to_df(tiled, vectors)
    assert rows(
        similarity.nearest_neighbours(df, 2), "left_id", "place", "right_id"
    ) == reference_top_k(scores, 2)


def test_grid_scales_with_input_to_bound_block_size(spark):
    spark.conf.set(settings.TILE_ENTRIES.name, 100)
    left, right = (
        spark.range(n).selectExpr("id % 10 AS term", "id div 10 AS id", "1D AS weight")
        for n in (5000, 1200)
    )
    assert grid_shape(Packed.of(left), Packed.of(right)) == [50, 12]


def test_replication_factor_is_unchanged_with_ten_times_the_blocks():
    assert (
        tiles.bundle_shape([6, 6], 4, 20)
        == tiles.bundle_shape([60, 60], 4, 20)
        == [4, 3]
    )
    assert tiles.bundle_shape([600, 1], 4, 20) == [30, 1]


def test_block_compression_is_lossless_and_compact():
    vectors = random_vectors(18, 20_000)
    terms = [[f"word{term % 300}" for term in vector] for vector in vectors.values()]
    weights = [list(vector.values()) for vector in vectors.values()]
    chunks = Block.of(
        pa.table({"id": list(vectors), "terms": terms, "weights": weights})[::-1]
    ).pieces()
    block = Block.from_pieces(chunks[::-1])
    assert block.ids.to_pylist() == list(vectors) and block.lengths.tolist() == list(
        map(len, terms)
    )
    assert block.terms.take(block.term).to_pylist() == [
        term for row_terms in terms for term in row_terms
    ]
    assert block.weight.tolist() == [
        weight for row_weights in weights for weight in row_weights
    ]
    assert len(chunks) > 1 and chunks.nbytes < 4 * len(block.weight)


@pytest.mark.parametrize("k", [1, 7])
def test_top_matches_in_wide_tile_with_many_ties(spark, k):
    left = random_vectors(19, 40)
    right = random_vectors(20, 1300)
    matches = similarity.top_matches(
        vectors_to_df(spark, left), vectors_to_df(spark, right), k
    )
    assert rows(matches, "left_id", "place", "right_id") == reference_top_k(
        reference_cosines(left, right), k
    )


def test_pair_scores_and_term_contributions_match_reference(tiled):
    left = random_vectors(7, 30)
    right = random_vectors(8, 30)
    pairs = [(a, b) for a in [*left, 99] for b in right if (a + b) % 3 == 0]
    pairs_df = table(tiled, "left_id bigint, right_id bigint", *pairs)
    sides = [Packed.of(vectors_to_df(tiled, side)) for side in (left, right)]
    expected = {
        pair: score
        for pair, score in reference_cosines(left, right).items()
        if pair in pairs
    }
    assert_scores(similarity.score_pairs(pairs_df, *sides), expected)
    contributions = similarity.term_contributions(pairs_df, *sides).toPandas()
    by_pair = contributions.groupby(["left_id", "right_id"])
    assert by_pair.term.agg(sorted).to_dict() == {
        (a, b): sorted(left[a].keys() & right[b]) for a, b in expected
    }
    assert by_pair.contribution.sum().to_dict() == pytest.approx(expected)


def test_connectivity_edges_stay_sparse_with_many_duplicates(spark):
    spark.conf.set(settings.TILE_VECTORS.name, 200)
    vectors = random_vectors(10, 100) | {
        key: {500: 1.0, 501: 2.0} for key in range(100, 400)
    }
    edges = rows(
        similarity.connectivity_edges(vectors_to_df(spark, vectors), 0.8),
        "left_id",
        "right_id",
    )
    all_edges = [
        pair
        for pair, score in reference_cosines(vectors, vectors).items()
        if round(score, 9) >= 0.8
    ]
    assert len(edges) < 4 * len(vectors) < len(all_edges) / 50
    assert reference_components(vectors, edges) == reference_components(
        vectors, all_edges
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(11).sample(range(200), 200)
    path = nodes[:80]
    star = nodes[80:150]
    cycle = nodes[150:170]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual = connected_components(
        spark.range(200),
        table(spark, "left_id bigint, right_id bigint", *edges, *edges),
    )
    assert rows(actual) == reference_components(nodes, edges)


def test_routing_meets_recall_target_beyond_audit_sample(spark, monkeypatch):
    monkeypatch.setattr(routing, "AUDITED_VECTORS", 200)
    left = random_vectors(15, 1000)
    right = random_vectors(16, 400)
    scores = reference_cosines(left, right)
    best_scores = {a: scores[a, b] for a, _, b in reference_top_k(scores, 1)}
    actual = rows(
        routing.approximate_best_match(
            vectors_to_df(spark, left), vectors_to_df(spark, right)
        )
    )
    assert all(score == pytest.approx(scores[a, b]) for a, b, score in actual)
    assert sum(score >= 0.9 * best_scores[a] for a, _, score in actual) >= 0.9 * len(
        best_scores
    )


def test_routing_uses_more_cells_and_terms_when_first_audit_fails(spark, monkeypatch):
    monkeypatch.setattr(routing, "HEAVY_WEIGHT", 0.99)
    monkeypatch.setattr(routing, "FIRST_AUDIT_DEPTH", 1)
    left = random_vectors(12, 60)
    right = random_vectors(13, 60)
    actual = routing.approximate_best_match(
        vectors_to_df(spark, left), vectors_to_df(spark, right), closeness=1 - 1e-9
    )
    scores = reference_cosines(left, right)
    best_scores = {a: scores[a, b] for a, _, b in reference_top_k(scores, 1)}
    assert dict(rows(actual, "left_id", "score")) == pytest.approx(best_scores)


def test_transposed_rows_contain_each_entry_once_in_order(huge):
    vectors = random_vectors(14, 60)
    entries = vectors_to_df(huge, vectors).toDF("row", "col", "value")
    assert rows(matrix.transpose(matrix.transpose(entries))) == rows(entries)
    segments = matrix.row_segments(matrix.transpose(entries))
    assert max(
        len(row.positions) for row in segments.collect()
    ) <= settings.SEGMENT_POSITIONS.of(huge)
    for term, positions, values in rows(matrix.whole_rows(segments)):
        assert list(zip(positions, values)) == [
            (key, vector[term]) for key, vector in vectors.items() if term in vector
        ]


def test_whole_rows_rejects_oversized_row(spark, monkeypatch):
    monkeypatch.setattr(matrix, "MAX_ROW_ENTRIES", 9)
    with pytest.raises(ValueError, match="has 10 entries"):
        matrix.whole_rows(
            matrix.row_segments(
                spark.range(10).selectExpr("'the' AS row", "id AS col", "1D AS value")
            )
        )


def test_score_pairs_balances_many_pairs_of_few_vectors_across_tasks(spark):
    spark.conf.set(settings.TILE_ENTRIES.name, 2000)
    vectors = Packed.of(vectors_to_df(spark, {key: {0: 1.0} for key in range(60)}))
    pairs = spark.range(3600).selectExpr("id div 60 AS left_id", "id % 60 AS right_id")
    rows_per_task = dict(
        rows(
            similarity.score_pairs(pairs, vectors, vectors)
            .groupBy(F.spark_partition_id())
            .count()
        )
    )
    assert sum(rows_per_task.values()) == 3600 and max(rows_per_task.values()) < 900


def test_term_frequency_partition_count_scales_with_input_size(either):
    texts = materialize(
        either.range(2000).selectExpr("id", "md5(string(id)) || ' taco' AS text")
    )
    either.conf.set(settings.COUNT_BYTES.name, math.ceil(estimated_bytes(texts) / 9))
    for id_filter, n_documents in ((None, 2000), (either.range(500), 500)):
        counts = term_frequency(Documents(texts, id_filter)).rows
        assert counts.rdd.getNumPartitions() == 9
        assert counts.where("term = 'taco'").count() == n_documents


def vectors_to_block(vectors: Vectors) -> Block:
    terms, weights = (
        [list(getter(vector)) for vector in vectors.values()]
        for getter in (dict.keys, dict.values)
    )
    return Block.of(pa.table({"id": list(vectors), "terms": terms, "weights": weights}))


def tile_top_k_scores(
    left: Vectors, right: Vectors, k: int, excluded=(), **options
) -> dict[tuple[int, int], float]:
    schema = pa.schema({"id": pa.int64(), "partners": pa.list_(pa.int64())})
    exclusions = pa.Table.from_pylist(
        [{"id": a, "partners": [b]} for a, b in excluded], schema
    )
    tile = tile_math.Tile(
        vectors_to_block(left).at_unit_length(),
        vectors_to_block(right).at_unit_length(),
        exclusions,
        **options,
    )
    row, col, score = map(np.concatenate, zip(*tile_math.best_per_row(tile, k, 1e9)))
    return dict(
        zip(
            zip(
                tile.left.ids.take(row).to_pylist(),
                tile.right.ids.take(col).to_pylist(),
            ),
            score,
        )
    )


def uniform_sparse_vectors(
    seed: int, ids: range, length: int, min_weight: float = 0
) -> Vectors:
    rng = random.Random(seed)
    return {
        key: {
            term: rng.uniform(min_weight, 1) for term in rng.sample(range(60), length)
        }
        for key in ids
    }


@pytest.mark.parametrize("left_length, lowest", [(3, 0), (30, 0), (3, -1), (30, -1)])
def test_low_precision_pass_keeps_near_ties_that_need_double_precision(
    monkeypatch, left_length, lowest
):
    monkeypatch.setattr(tile_math, "_PANEL_VECTORS", 700)
    monkeypatch.delattr(tile_math.Tile, "strips")
    rng = random.Random(23)
    originals = uniform_sparse_vectors(24, range(500), 6, lowest)
    left = uniform_sparse_vectors(25, range(30), left_length, lowest)
    right = {
        b: {term: x + rng.random() * 3e-8 for term, x in originals[b % 500].items()}
        for b in range(2000)
    }
    scores = reference_cosines(left, right)
    excluded = {(a, b) for a, _, b in reference_top_k(scores, 1)}
    allowed = {
        pair: score
        for pair, score in scores.items()
        if score > 0 and pair not in excluded
    }
    actual = tile_top_k_scores(left, right, 2, excluded)
    assert reference_top_k(actual, 9) == reference_top_k(allowed, 2)
    assert actual == pytest.approx({pair: scores[pair] for pair in actual}, rel=1e-13)


def test_many_ties_and_tiny_weights_fall_back_to_double_precision():
    assert tile_top_k_scores({0: {0: 1.0}}, {b: {0: 1.0} for b in range(999)}, 2) == {
        (0, 0): 1.0,
        (0, 1): 1.0,
    }
    right = {b: {b + 2: 1.0} for b in range(999)} | {7: {0: 1e-30, 9: 1.0}}
    assert list(tile_top_k_scores({0: {0: 1e-30, 1: 1.0}}, right, 2)) == [(0, 7)]


def test_tile_prunes_candidates_below_top_k_of_earlier_tiles():
    left = uniform_sparse_vectors(26, range(30), 5)
    state = {}
    blocks = [
        uniform_sparse_vectors(start, range(start, start + 600), 6)
        for start in range(0, 4800, 600)
    ]
    actual = {
        pair: score
        for right in blocks
        for pair, score in tile_top_k_scores(left, right, 3, carried=state).items()
    }
    right_vectors = {b: vector for right in blocks for b, vector in right.items()}
    assert reference_top_k(actual, 3) == reference_top_k(
        reference_cosines(left, right_vectors), 3
    )
    assert len(actual) < 3 * len(left) * len(blocks) / 2


def test_segment_compression_is_lossless_and_compact(spark):
    entries = spark.range(60_000).selectExpr(
        "'word' || (id % 997) term", "ln(2 + id % 997) weight", "id % 200 id"
    )
    segments = Packed.of(entries).segments.withColumn("block", F.col("id") % 2)
    parts = tiles.compress_segments_by_block(segments).toArrow()
    assert parts.nbytes < 5 * 60_000
    block = tiles.block_from_parts(parts)
    actual = zip(
        block.terms.take(block.term).to_pylist(),
        block.weight,
        block.ids.take(block.rows()).to_pylist(),
    )
    assert block.ids.to_pylist() == list(range(200)) and sorted(actual) == rows(entries)


def test_cell_assignments_without_a_vector_are_ignored(spark):
    cells = table(spark, "id bigint, cell int", (1, 0), (2, 0))
    assert (
        rows(
            similarity.top_matches(
                vectors_to_df(spark, {}),
                vectors_to_df(spark, {1: {0: 1.0}}),
                within=[cells] * 2,
            )
        )
        == []
    )


def test_task_reads_left_blocks_lazily():
    left = random_vectors(27, 20)
    right = random_vectors(28, 20)
    consumed = []

    def generate_batches():
        for i in range(-1, 10):
            consumed.append(i)
            role, vectors = (
                (tile_math.RIGHT, right) if i < 0 else (tile_math.LEFT, left)
            )
            chunks = tiles._compress_block(
                (pa.scalar(max(i, 0)),),
                pa.table({"part": [vectors_to_block(vectors).to_bytes()]}),
            )
            for name, value in {
                "role": role,
                "turn": i,
                "other": 0,
                "id": 0,
                "partners": [0],
            }.items():
                chunks = chunks.append_column(name, pa.repeat(value, len(chunks)))
            yield from chunks.to_batches()

    scoring = tiles.ScoringSpec(
        partial(tile_math.at_least, min_score=0, scale=1e9), {"score": "double"}
    )
    scored = scoring.of_bundles(generate_batches(), triangle=False)
    first_batch = next(scored)
    assert consumed == [-1, 0, 1]
    assert len(first_batch) + sum(map(len, scored)) == 10 * len(
        reference_cosines(left, right)
    )


def test_dense_tile_emits_scores_in_bounded_batches():
    vector = {"terms": [0], "weights": [1.0], "partners": [0]}
    tile_rows = pa.Table.from_pylist(
        [{"id": key, "role": role, **vector} for key in range(1500) for role in (0, 1)]
    )
    scoring = tiles.ScoringSpec(
        partial(tile_math.at_least, min_score=0, scale=1e9), {"score": "double"}
    )
    batch_sizes = list(map(len, scoring.of_tile(iter(tile_rows.to_batches()))))
    assert sum(batch_sizes) == 1500**2 and max(batch_sizes) < 400_000


def test_mapped_terms_are_aggregated_in_one_shuffle(spark):
    counts = term_frequency(documents(spark, ["taco tacos salsa", "tacos"])).stored()
    stems = table(
        spark,
        "term string, replacement string",
        ("taco", "taco"),
        ("tacos", "taco"),
        ("salsa", "salsa"),
    )
    stemmed = counts.mapped(materialize(stems)).rows
    assert physical_plan(stemmed).count("hashpartitioning") == 1
    assert rows(stemmed) == [(1, "salsa", 1), (1, "taco", 2), (2, "taco", 1)]


def test_searches_reuse_compressed_blocks_within_scratch_scope(spark, monkeypatch):
    spark.conf.set(settings.TILE_VECTORS.name, 13)
    vectors = random_vectors(29, 30)
    original_fn = tiles._compressed
    calls = []
    monkeypatch.setattr(
        tiles,
        "_compressed",
        lambda side, *args: calls.append(side) or original_fn(side, *args),
    )
    packed = Packed.of(vectors_to_df(spark, vectors))
    expected = reference_top_k(reference_cosines(vectors, vectors), 2)
    with scratch_scope(spark):
        for _ in range(2):
            assert (
                rows(
                    similarity.top_matches(packed, packed, 2),
                    "left_id",
                    "place",
                    "right_id",
                )
                == expected
            )
    assert sum(side is packed for side in calls) == 1
    assert (
        rows(similarity.top_matches(packed, packed, 2), "left_id", "place", "right_id")
        == expected
    )


def test_normalization_partition_count_scales_with_input_size(huge):
    huge.conf.set(settings.JOIN_ROWS.name, 400)
    normalized = normalize_vectors(
        huge.range(4000).selectExpr("id % 4 AS term", "3D AS weight", "id div 4 AS id")
    )
    assert normalized.rdd.getNumPartitions() == 10
    assert rows(normalized.groupBy("weight").count()) == [(0.5, 4000)]


def test_hybrid_score_adds_dot_product_to_weighted_cosine(tiled):
    left = random_vectors(31, 20)
    right = random_vectors(32, 20)

    def add_feature(vectors: Vectors):
        features = table(
            tiled,
            "id bigint, term string, weight double",
            *((key, "#", key + 1.0) for key in vectors),
        )
        return (
            vectors_to_df(tiled, vectors)
            .withColumn("term", F.col("term").cast("string"))
            .union(features)
        )

    cosines = reference_cosines(left, right)
    expected = {
        (a, b): (a + 1) * (b + 1) - 0.5 * cosines.get((a, b), 0)
        for a in left
        for b in right
    }
    matches = similarity.top_matches(
        add_feature(left), add_feature(right), 20, unit=tiles.HybridScore("#", -0.5)
    )
    assert_scores(matches, expected)


def test_low_weight_terms_are_pruned_before_cell_bounds_shuffle(spark):
    vectors = {
        key: {term: 0.01 for term in range(50)} | {100 + key % 7: key + 1.0}
        for key in range(30)
    }
    entries = vectors_to_df(spark, vectors)
    assert routing._prune_low_weights(Packed.of(entries.coalesce(1)), 0.1).count() == 30
    cells, expected = routing._cells(entries), {}
    for key, cell in rows(cells, "id", "cell"):
        expected[cell, 100 + key % 7] = (key + 1) / math.hypot(*vectors[key].values())
    bounds = routing._cell_upper_bounds(
        Packed.of(entries.repartition(5, "term")), cells, 0.1
    )
    assert {
        (cell, term): weight for cell, term, weight in rows(bounds.entries)
    } == pytest.approx(expected)


def test_compressed_vectors_are_repartitioned_to_assigned_blocks(spark):
    vectors = random_vectors(33, 40)
    segments = Packed.of(vectors_to_df(spark, vectors).repartition(3, "term")).segments
    assignments = table(
        spark, "id bigint, block int", *((key, key % 3) for key in range(1, 50))
    )
    shuffled = tiles._repartition_parts(
        tiles.compress_segments_by_block(
            segments.withColumn("block", assign_block("id", 3))
        ),
        3,
        assignments,
    )
    parts = [
        (block_id, Block.from_bytes(bytes(part)))
        for block_id, part in shuffled.collect()
    ]
    actual = [
        (key, block_id, n)
        for block_id, part in parts
        for key, n in zip(part.ids.to_pylist(), part.lengths)
    ]
    assert sorted(actual) == [(key, key % 3, len(vectors[key])) for key in range(1, 40)]


def test_pruned_term_counts_are_not_shuffled(huge):
    docs = documents(
        huge,
        [f"the and of food good {dish}" for dish in ("taco", "pizza", "sushi") * 20],
    )
    users, _ = pruned_vectors(
        docs, docs, table(huge, "word string", ("the",), ("the",), ("sushi",))
    )
    assert count_shuffled_rows(users) < 10
    assert rows(users.groupBy("term").count()) == [("pizza", 20), ("taco", 20)]


@pytest.mark.parametrize("bundle_blocks, tasks", [(12, 12), (1, 25)])
def test_tasks_read_stored_blocks_without_shuffling_replicas(
    spark, bundle_blocks, tasks
):
    spark.conf.set(settings.TILE_VECTORS.name, 13)
    spark.conf.set(settings.BUNDLE_BLOCKS.name, bundle_blocks)
    left = uniform_sparse_vectors(34, range(60), 20)
    right = uniform_sparse_vectors(35, range(60), 20)
    scores = similarity.cross_cosine(
        vectors_to_df(spark, left), vectors_to_df(spark, right)
    )
    assert "Exchange" not in physical_plan(scores)
    assert scores.select(F.spark_partition_id()).distinct().count() == tasks
    assert_scores(scores, reference_cosines(left, right))


def test_each_pair_is_scored_once_when_tasks_span_multiple_jobs(spark, monkeypatch):
    spark.conf.set(settings.TILE_VECTORS.name, 13)
    vectors = random_vectors(36, 50)
    packed = Packed.of(vectors_to_df(spark, vectors))
    monkeypatch.setattr(tiles, "_TASKS_PER_JOB", 4)
    expected = {
        (a, b): score
        for (a, b), score in reference_cosines(vectors, vectors).items()
        if a < b
    }
    assert_scores(similarity.all_pairs_cosine(packed), expected)


def test_concentration_retains_matches_and_cleans_up_intermediate_vectors(
    spark, odd_folder
):
    with scratch_scope(spark):
        assert (
            recommendation_concentration(spark, odd_folder).where("n_users > 0").count()
            > 0
        )
        files = Path(urlparse(current_scope()).path).rglob("*.parquet")
        columns = {name for file in files for name in pq.read_schema(file).names}
    assert "score" in columns and not columns & {"term", "terms", "piece"}


def test_tiles_emit_only_top_contributing_terms_including_ties(spark):
    vector = {term: 1 + term / 1000 for term in range(100)} | {
        50: 9.0,
        60: 5.0,
        70: 5 + 1e-12,
    }
    entries = vectors_to_df(spark, {1: vector, 2: {200: 1.0}})
    packed = Packed.of(entries)
    pairs = table(spark, "left_id bigint, right_id bigint", (1, 1), (1, 2), (2, 2))
    top_terms = similarity.term_contributions(pairs, packed, packed, 2)
    assert rows(top_terms, "left_id", "term") == [(1, 50), (1, 60), (1, 70), (2, 200)]
    explained = explain_matches(entries, entries, 2)
    assert rows(explained, "user_id", "place", "word") == [
        (1, 1, 50),
        (1, 2, 60),
        (2, 1, 200),
    ]


def test_excluded_pairs_are_shuffled_once(spark, monkeypatch):
    spark.conf.set(settings.TILE_VECTORS.name, 13)
    left = random_vectors(37, 30)
    right = random_vectors(38, 30)
    plans = []

    def materialize_spy(df, **options):
        if df.sparkSession is spark and "partners" in df.columns:
            plans.append(physical_plan(df))
        return materialize(df, **options)

    monkeypatch.setattr(tiles, "materialize", materialize_spy)
    scores = reference_cosines(left, right)
    excluded = [(a, b) for a, _, b in reference_top_k(scores, 2)]
    duplicated = table(spark, "left_id bigint, right_id bigint", *excluded, *excluded)
    matches = similarity.top_matches(
        vectors_to_df(spark, left), vectors_to_df(spark, right), 3, exclude=duplicated
    )
    assert [plan.count("Exchange") for plan in plans] == [1]
    allowed = {pair: scores[pair] for pair in scores.keys() - excluded}
    assert rows(matches, "left_id", "place", "right_id") == reference_top_k(allowed, 3)


def test_normalization_is_not_coalesced_with_many_shuffle_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set(settings.JOIN_ROWS.name, 400)
    normalized = normalize_vectors(
        spark.range(4000).selectExpr("id % 4 AS term", "3D AS weight", "id div 4 AS id")
    )
    rows_per_task = dict(rows(normalized.groupBy(F.spark_partition_id()).count()))
    assert sum(rows_per_task.values()) == 4000 and max(rows_per_task.values()) < 600


def topical_vectors(
    seed: int, ids: range, length: int, min_weight: float = 0
) -> Vectors:
    """Generate vectors with half their terms from one of 20 topics and the rest from a long-tailed distribution."""
    rng, vectors = random.Random(seed), {}
    for key in ids:
        topic_offset = 40 * rng.randrange(20)
        terms = rng.sample(range(topic_offset, topic_offset + 40), length // 2)
        terms += [800 + int(3000 * rng.random() ** 3) for _ in terms]
        vectors[key] = {
            term: rng.uniform(min_weight, 1) * rng.choice([1, 1, 1, 8])
            for term in terms
        }
    return vectors


@pytest.fixture
def few_folds(monkeypatch) -> None:
    monkeypatch.setattr(tile_math, "_BOUNDED_WIDTH", 1000)
    monkeypatch.setattr(tile_math, "_MOST_FOLDS", 256)


@pytest.mark.parametrize("k, lowest", [(1, 0), (3, 0), (3, -1)])
def test_upper_bound_pruning_finds_top_k_without_scoring_all_pairs(
    few_folds, monkeypatch, k, lowest
):
    left = topical_vectors(39, range(40), 50, lowest)
    right = topical_vectors(40, range(2000), 50, lowest)
    scores = reference_cosines(left, right)
    original_fn = tile_math._best_of_all_pairs
    fallback_rows = []
    state = {}
    excluded = {(a, b) for a, _, b in reference_top_k(scores, 1)}

    def all_pairs_spy(tile, *args):
        if tile.width == len(right):
            fallback_rows.append(tile.height)
        return original_fn(tile, *args)

    monkeypatch.setattr(tile_math, "_best_of_all_pairs", all_pairs_spy)
    actual = tile_top_k_scores(left, right, k, excluded, carried=state)
    allowed = {
        pair: score
        for pair, score in scores.items()
        if score > 0 and pair not in excluded
    }
    assert reference_top_k(actual, 9) == reference_top_k(allowed, k)
    assert actual == pytest.approx({pair: scores[pair] for pair in actual}, rel=1e-12)
    assert sum(fallback_rows) < len(left) / 4


@pytest.mark.parametrize("folds, copies", [(256, 60), (256, 1500), (8, 0)])
def test_rows_with_inconclusive_bounds_fall_back_to_exhaustive_scoring(
    few_folds, folds, copies
):
    left = topical_vectors(41, range(30), 50) | {30: {-1: 1.0}, 31: {-2: 1.0}}
    right = (
        topical_vectors(42, range(6000), 50)
        | {4 * b: left[0] for b in range(copies)}
        | {5001: {-2: 1.0}}
    )
    scores = reference_cosines(left, right)
    state = {"folds": folds}
    actual = {}
    excluded = {(a, b) for a, _, b in reference_top_k(scores, 1) if a < 30}
    for start in (4000, 0, 2000):
        actual |= tile_top_k_scores(
            left,
            {b: right[b] for b in range(start, start + 2000)},
            3,
            excluded,
            carried=state,
        )
        assert state["folds"] >= tile_math._LEAST_FOLDS or copies
    assert reference_top_k(actual, 3) == reference_top_k(
        {pair: scores[pair] for pair in scores.keys() - excluded}, 3
    )


def test_top_k_scores_left_block_against_all_right_blocks_in_one_task(spark):
    spark.conf.set(settings.TILE_VECTORS.name, 13)
    left = uniform_sparse_vectors(43, range(150), 20)
    right = uniform_sparse_vectors(44, range(60), 20)
    scores = similarity.top_k_candidate_scores(
        vectors_to_df(spark, left), vectors_to_df(spark, right), 2
    )
    actual = rows(scores.select("left_id", "right_id", "score", F.spark_partition_id()))
    assert len({(a, task) for a, _, _, task in actual}) == len(left)
    assert reference_top_k(
        {(a, b): score for a, b, score, _ in actual}, 2
    ) == reference_top_k(reference_cosines(left, right), 2)


def long_segments(n_vectors: int = 4000, length: int = 1000) -> pa.Table:
    indices = np.arange(n_vectors * length)
    offsets = np.arange(n_vectors + 1, dtype=np.int32) * length
    terms, weights = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (indices % 1009, 1.0 + indices % 7)
    )
    return pa.table({"id": np.arange(n_vectors), "terms": terms, "weights": weights})


def traced(step, *arguments) -> tuple:
    tracemalloc.start()
    return step(*arguments), tracemalloc.get_traced_memory()[1]


def measure_peak_memory(step, *arguments) -> tuple:
    """Return the result and peak memory of `step`, run in a separate process to exclude unrelated allocations."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(traced, step, *arguments).result()


def scores_with_themselves(block: Block, ids: range) -> list[float]:
    scoring = tiles.ScoringSpec(
        tile_math.listed_scores, {"score": "double"}, listed_only=True
    )
    self_pairs = pa.table({"id": list(ids), "partners": [[key] for key in ids]})
    return pa.Table.from_batches(scoring._of_blocks(block, block, self_pairs, {}))[
        "score"
    ].to_pylist()


def test_listed_pairs_are_scored_without_copying_vectors():
    block = Block.of(long_segments()).at_unit_length()
    scores, peak_bytes = measure_peak_memory(scores_with_themselves, block, range(3900))
    assert scores == pytest.approx([1] * 3900)
    assert peak_bytes < block.term.nbytes + block.weight.nbytes


def test_upper_bound_pruning_gives_symmetric_scores_for_mutual_neighbours(few_folds):
    vectors = topical_vectors(45, range(1600), 50)
    state = {}
    actual = tile_top_k_scores(vectors, vectors, 3, carried=state)
    mutual = {(a, b): actual[b, a] for a, b in actual if a != b and (b, a) in actual}
    assert "folds" in state and len(mutual) > 500
    assert mutual == pytest.approx({pair: actual[pair] for pair in mutual}, rel=1e-14)
    subset = {a: vectors[a] for a in range(30)}
    assert reference_top_k(actual, 3)[:90] == reference_top_k(
        reference_cosines(subset, vectors), 3
    )


def test_large_segment_batch_is_compressed_in_bounded_parts():
    segments = long_segments(5000).append_column(
        "block", pa.array(np.zeros(5000, np.int32))
    )
    parts = pa.Table.from_batches(tiles._compress_parts(iter(segments.to_batches())))
    sizes = [len(Block.from_bytes(part).weight) for part in parts["part"].to_pylist()]
    assert max(sizes) * segments.nbytes / sum(sizes) < 1.1 * tiles._PART_BYTES
    np.testing.assert_array_equal(
        tiles.block_from_parts(parts).weight, Block.of(segments).weight
    )


def norms_once_opened(stored: pa.Table) -> np.ndarray:
    return (
        tiles.ScoringSpec(tile_math.listed_scores, {"score": "double"})
        ._opened(stored)[0]
        .norms()
    )


def test_stored_block_is_decompressed_and_normalized_with_low_memory_overhead():
    block = Block.of(long_segments())
    stored = tiles._compress_block(
        (pa.scalar(0),), pa.table({"part": [block.to_bytes()]})
    )
    norms, peak_bytes = measure_peak_memory(
        norms_once_opened, stored.append_column("role", pa.repeat(0, len(stored)))
    )
    np.testing.assert_allclose(norms, np.ones(len(block.ids)))
    assert peak_bytes < 1.5 * (block.term.nbytes + block.weight.nbytes)
