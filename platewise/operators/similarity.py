"""Exact cosine similarity between sparse vectors stored as rows of ``id``, ``term`` and ``weight``.

Ids and terms may be strings or numbers, but their types must match on both sides.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.functions.numbers import SCORE_SCALE, meets_threshold
from platewise.operators import tile_math
from platewise.operators.features import normalize_vectors
from platewise.operators.joins import semi_join
from platewise.operators.ranking import top_scores_per_group
from platewise.operators.tile_math import LEFT, RIGHT
from platewise.operators.tiles import (
    CellAssignments,
    HybridScore,
    Packed,
    ScoringSpec,
    multiply_in_tiles,
    multiply_in_triangle,
)
from platewise.session import map_concurrently
from platewise.sources.scratch import materialize

# Vectors can be packed once and reused across searches.
Vectors = DataFrame | Packed

_PAIR_KEY = ["left_id", "right_id"]
_SCORE_SCHEMA = {"score": "double"}


def _partially_normalize(
    vectors: DataFrame, hybrid_score: HybridScore, role: int
) -> DataFrame:
    skip_normalization = F.col("term").startswith(hybrid_score.prefix)
    normalized_df = normalize_vectors(vectors.filter(~skip_normalization)).withColumn(
        "weight", F.col("weight") * hybrid_score.length(role)
    )
    return normalized_df.unionByName(vectors.filter(skip_normalization))


def _join_on_terms(
    left: DataFrame,
    right: DataFrame,
    within: CellAssignments | None,
    unit: bool | HybridScore,
) -> DataFrame:
    """Return the ``product`` of the weights for every ``term`` shared by a ``left_id`` and a ``right_id``."""
    if isinstance(unit, HybridScore):
        left = _partially_normalize(left, unit, LEFT)
        right = _partially_normalize(right, unit, RIGHT)
    elif unit:
        left = normalize_vectors(left)
        right = normalize_vectors(right)
    join_keys = ["term"]
    if within:
        left = left.join(within[LEFT], "id")
        right = right.join(within[RIGHT], "id")
        join_keys = ["term", "cell"]
    return (
        left.selectExpr(*join_keys, "id AS left_id", "weight")
        .join(
            right.selectExpr(*join_keys, "id AS right_id", "weight AS other"), join_keys
        )
        .selectExpr(*_PAIR_KEY, "term", "weight * other AS product")
    )


def _pack_both(left: Vectors, right: Vectors) -> list[Packed]:
    spark = (left.segments if isinstance(left, Packed) else left).sparkSession
    return (
        [Packed.of(left)] * 2
        if left is right
        else map_concurrently(spark, Packed.of, (left, right))
    )


def _split_oversized_vectors(
    vectors: Packed, max_entries: int
) -> tuple[Packed, DataFrame]:
    oversized_ids = materialize(vectors.ids_longer_than(max_entries))
    return vectors.only(vectors.ids().subtract(oversized_ids)), semi_join(
        vectors.entries, oversized_ids, "id"
    )


def _compute_scores(
    left: Vectors,
    right: Vectors,
    selector: Callable,
    *,
    values: dict[str, str] = _SCORE_SCHEMA,
    exclude: DataFrame | None = None,
    only: DataFrame | None = None,
    within: CellAssignments | None = None,
    unit: bool | HybridScore = True,
    triangle: bool = False,
    learns: bool = False,
) -> DataFrame:
    """The scores that ``pick`` keeps, and all positive scores of any vector too long for a tile.

    There can only be a few of those, so they can afford a join on the term, which never gathers them.
    Pairs may be listed either to ``exclude`` them or to score ``only`` them, as ``pick`` expects.
    With ``triangle``, both sides are the same and only pairs whose lower id is on the left are sure to come.
    """
    left, right = _pack_both(left, right)
    spark = left.segments.sparkSession
    filter_pairs = only if exclude is None else exclude.select(_PAIR_KEY).dropna()
    scoring_spec = ScoringSpec(
        selector, values, unit, listed_only=only is not None, learns=learns
    )

    def score_in_tiles(*sides: Packed) -> DataFrame:
        if triangle:
            return multiply_in_triangle(sides[LEFT], scoring_spec)
        return multiply_in_tiles(*sides, scoring_spec, filter_pairs, within)

    max_entries = settings.TILE_ENTRIES.of(spark)
    if max(left.longest, right.longest) <= max_entries:
        return score_in_tiles(left, right)

    (regular_left, oversized_left), (regular_right, oversized_right) = (
        _split_oversized_vectors(side, max_entries) for side in (left, right)
    )
    tile_scores = score_in_tiles(regular_left, regular_right)
    products = _join_on_terms(oversized_left, right.entries, within, unit)
    products = products.union(
        _join_on_terms(regular_left.entries, oversized_right, within, unit)
    )
    oversized_scores = products.groupBy(
        [name for name in products.columns if name in tile_scores.columns]
    ).agg(F.sum("product").alias("score"), F.count("*").alias("n_shared"))
    if filter_pairs is not None:
        oversized_scores = oversized_scores.join(
            filter_pairs, _PAIR_KEY, "left_anti" if only is None else "left_semi"
        )
    return tile_scores.union(
        oversized_scores.filter("score > 0").select(tile_scores.columns)
    )


def top_k_candidate_scores(
    left: Vectors, right: Vectors, k: int = 1, **options
) -> DataFrame:
    """Return a small set of positive scores guaranteed to include the ``top_matches`` results for these options."""
    return _compute_scores(
        left,
        right,
        partial(tile_math.best_per_row, k=k, scale=SCORE_SCALE),
        learns=True,
        **options,
    )


def top_matches(
    left: Vectors,
    right: Vectors,
    k: int = 1,
    *,
    exclude: DataFrame | None = None,
    within: CellAssignments | None = None,
    unit: bool | HybridScore = True,
) -> DataFrame:
    """For each ``left_id``, return the top ``k`` values of ``right_id`` by positive ``score``, ranked by ``place``.

    Ties are broken by lowest id. ``exclude`` lists pairs of ``left_id`` and ``right_id`` to skip.
    With ``within``, only vectors that share a cell are scored. The score is cosine similarity if ``unit``
    is True, the raw dot product if it is False, or a combination of the two if it is a ``HybridScore``.
    """
    scores = top_k_candidate_scores(
        left, right, k, exclude=exclude, within=within, unit=unit
    )
    return top_scores_per_group(scores, "left_id", "score", "right_id", k)


def nearest_neighbours(
    vectors: Vectors, k: int, query_ids: DataFrame | None = None
) -> DataFrame:
    """Return the ``top_matches`` of every vector, or only those in ``query_ids``, excluding self-matches."""
    packed = Packed.of(vectors)
    candidates = top_k_candidate_scores(
        packed if query_ids is None else packed.only(query_ids), packed, k + 1
    ).filter("left_id != right_id")
    return top_scores_per_group(candidates, "left_id", "score", "right_id", k)


def cross_cosine(left: Vectors, right: Vectors, min_score: float = 0.0) -> DataFrame:
    """Return the ``score`` and shared term count ``n_shared`` for each left-right pair with a term in common."""
    selector = partial(
        tile_math.with_shared_terms, min_score=min_score, scale=SCORE_SCALE
    )
    return _compute_scores(
        left, right, selector, values={**_SCORE_SCHEMA, "n_shared": "bigint"}
    ).filter(meets_threshold("score", min_score))


def all_pairs_cosine(vectors: Vectors, min_score: float = 0.0) -> DataFrame:
    """Return one ``score`` per pair of vectors with a term in common, with the lower id as ``left_id``."""
    selector = partial(tile_math.at_least, min_score=min_score, scale=SCORE_SCALE)
    return (
        _compute_scores(vectors, vectors, selector, triangle=True)
        .filter("left_id < right_id")
        .filter(meets_threshold("score", min_score))
    )


def connectivity_edges(vectors: Vectors, min_score: float) -> DataFrame:
    """Return a small subset of the pairs scoring at least ``min_score`` that preserves their connected components."""
    selector = partial(tile_math.spanning_links, min_score=min_score, scale=SCORE_SCALE)
    return (
        _compute_scores(vectors, vectors, selector)
        .filter("left_id != right_id")
        .filter(meets_threshold("score", min_score))
    )


def _compute_for_pairs(
    pairs: DataFrame, left: Vectors, right: Vectors, selector: Callable, **options
) -> DataFrame:
    """Score the given pairs. A tile receives only the vectors paired within it, so cost scales with the pair count."""

    def filter_to_pairs(vectors: Vectors, id_col: str) -> Vectors:
        return (
            vectors
            if isinstance(vectors, Packed)
            else semi_join(vectors, pairs.select(F.col(id_col).alias("id")), "id")
        )

    return _compute_scores(
        filter_to_pairs(left, "left_id"),
        filter_to_pairs(right, "right_id"),
        selector,
        only=pairs.select(_PAIR_KEY),
        **options,
    )


def score_pairs(
    pairs: DataFrame, left: Vectors, right: Vectors, unit: bool = True
) -> DataFrame:
    """Score distinct, materialized pairs of ``left_id`` and ``right_id``, keeping those with a positive ``score``."""
    return _compute_for_pairs(pairs, left, right, tile_math.listed_scores, unit=unit)


def term_contributions(
    pairs: DataFrame, left: Packed, right: Packed, k: int | None = None
) -> DataFrame:
    """Break down the ``score_pairs`` result into the ``contribution`` of each shared ``term``.

    If ``k`` is set, terms that cannot be in a pair's top ``k`` may be omitted.
    """
    value_schema = {
        **_SCORE_SCHEMA,
        "term": left.entries.schema["term"].dataType.simpleString(),
    }
    term_scores = _compute_for_pairs(
        pairs,
        left,
        right,
        partial(tile_math.listed_terms, k=k, scale=SCORE_SCALE),
        values=value_schema,
    )
    return term_scores.withColumnRenamed("score", "contribution")
