"""Approximate nearest-neighbour search that scores about sqrt(n) of the n right vectors per query.

Right vectors are grouped into small cells. A cell's maximum weight per term gives an upper bound on
any member's score (Ding and Suel 2011), so each left vector probes only the cells with the highest
bounds and is scored exactly within them. High-weight terms alone rank cells almost as well, at a
fraction of the cost. The number of cells to probe is calibrated on a sample.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.hashing import DEFAULT_SEED
from platewise.functions.numbers import quantize_score
from platewise.operators.features import l2_norm
from platewise.operators.joins import join_dimension
from platewise.operators.ranking import assign_index, take_keys
from platewise.operators.similarity import top_matches
from platewise.operators.tiles import Packed
from platewise.session import run_concurrently
from platewise.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

AUDITED_VECTORS = 1000

# Initial number of cells ranked per vector during calibration. Increased until the recall target is met.
FIRST_AUDIT_DEPTH = 256

# Threshold for a high-weight term in a unit vector. At most 100 terms per vector can reach it.
HEAVY_WEIGHT = 0.1

_AUDITED_MATCHES = 20
_STANDARD_ERRORS = 3.5

# Floating-point tolerance: a sum of squares varies slightly with summation order.
_SLACK = 1e-6


def _cells(right: DataFrame) -> DataFrame:
    """Return each vector's ``cell``, L2 ``length`` and entry count ``n``. Equal-sized cells fill in top-term order."""
    top_term = F.min_by("term", F.struct(-quantize_score("weight"), "term")).alias(
        "heaviest"
    )
    vector_stats, metrics = materialize_with_metrics(
        right.groupBy("id").agg(
            top_term, l2_norm().alias("length"), F.count("*").alias("n")
        ),
        vectors=F.count("*"),
    )
    cell_size = math.isqrt(metrics["vectors"]) // 2 + 1
    indexed_df = assign_index(vector_stats, ["heaviest", "id"])
    # Use a member's id as the cell id so that cell ids and vector ids have the same type.
    return materialize(
        indexed_df.selectExpr(
            "*", f"min(id) OVER (PARTITION BY idx div {cell_size}) AS cell"
        )
    )


def _prune_low_weights(vectors: Packed, min_weight: float) -> DataFrame:
    """Keep entries that may reach ``min_weight`` once normalized. A segment's norm never exceeds its vector's."""
    segment_norm = F.expr(
        "sqrt(aggregate(weights, 0D, (total, weight) -> total + weight * weight))"
    )
    segments_with_floor = vectors.segments.withColumn(
        "floor", segment_norm * min_weight * (1 - _SLACK)
    )
    entries = segments_with_floor.selectExpr(
        "id", "floor", "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )
    return entries.filter("weight >= floor").drop("floor")


def _cell_upper_bounds(right: Packed, cells: DataFrame, min_weight: float) -> Packed:
    """Return each cell's maximum normalized weight per term, ignoring weights below ``min_weight``."""
    cell_entries = join_dimension(
        _prune_low_weights(right, min_weight), cells, "id", rows="n"
    )
    high_weights = cell_entries.selectExpr(
        "cell AS id", "term", "weight / length AS weight"
    ).filter(F.col("weight") >= min_weight)
    return Packed.of(
        high_weights.groupBy("id", "term").agg(F.max("weight").alias("weight"))
    )


def _near_optimal_cells(
    sample: Packed, right: Packed, cells: DataFrame, closeness: float
) -> DataFrame:
    """For each sampled ``left_id``, return the cells with a match scoring at least ``closeness`` times its best."""
    matches = top_matches(sample, right, _AUDITED_MATCHES)
    near_optimal_matches = matches.withColumn(
        "best", F.max("score").over(Window.partitionBy("left_id"))
    ).filter(F.col("score") >= closeness * F.col("best"))
    return near_optimal_matches.join(
        cells.withColumnRenamed("id", "right_id"), "right_id"
    ).select("left_id", "cell")


def _estimate_probe_count(
    sample: Packed, relevant_cells: DataFrame, bounds: Packed, target_recall: float
) -> int | None:
    """Estimate the probes needed to reach ``target_recall`` on the sample with a safety margin, or None if unreachable."""
    depth = FIRST_AUDIT_DEPTH
    while True:
        routes = top_matches(sample, bounds, depth, unit=False).withColumnRenamed(
            "right_id", "cell"
        )
        first_hit_ranks = (
            relevant_cells.join(routes, ["left_id", "cell"], "left")
            .groupBy("left_id")
            .agg(F.min("place"))
        )
        probe_counts = sorted(rank or math.inf for _, rank in first_hit_ranks.collect())
        required_hits = len(
            probe_counts
        ) * target_recall + _STANDARD_ERRORS * math.sqrt(
            len(probe_counts) * target_recall * (1 - target_recall)
        )
        if (
            n_probes := max(probe_counts[: math.ceil(required_hits)], default=1)
        ) <= depth:
            return n_probes
        if depth >= bounds.n_vectors:
            return None
        depth *= 4


def approximate_best_match(
    left: DataFrame,
    right: DataFrame,
    closeness: float = 0.9,
    target_recall: float = 0.9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return an approximate best match for each left vector, with its exact score.

    Aims for a ``target_recall`` fraction of matches to score at least ``closeness`` times their optimum.
    An exact search on a sample of the left vectors sets the number of cells to probe, with a margin
    for sampling error. That number is not capped, and low-weight terms are added to the bounds
    if the high-weight terms alone cannot reach the target.
    """
    queries, targets, cell_members = run_concurrently(
        left.sparkSession,
        lambda: Packed.of(left),
        lambda: Packed.of(right),
        lambda: _cells(right),
    )
    cells = cell_members.select("id", "cell")
    sample = queries.only(
        materialize(take_keys(queries.ids(), "id", AUDITED_VECTORS, seed))
    )
    relevant_cells, bounds = run_concurrently(
        left.sparkSession,
        lambda: materialize(_near_optimal_cells(sample, targets, cells, closeness)),
        lambda: _cell_upper_bounds(targets, cell_members, HEAVY_WEIGHT),
    )
    n_probes = _estimate_probe_count(sample, relevant_cells, bounds, target_recall)
    if n_probes is None:
        bounds = _cell_upper_bounds(targets, cell_members, 0)
        n_probes = (
            _estimate_probe_count(sample, relevant_cells, bounds, target_recall)
            or bounds.n_vectors
        )
    routes = materialize_with_cleanup(
        left.sparkSession,
        lambda: top_matches(queries, bounds, n_probes, unit=False).selectExpr(
            "left_id id", "right_id cell"
        ),
    )
    return top_matches(queries, targets, within=(routes, cells)).drop("place")
