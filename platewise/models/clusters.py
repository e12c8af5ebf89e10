"""Spherical k-means (Dhillon and Modha 2001) over a vocabulary of any size.

MLlib runs the initial iterations on hashed vectors, whose centroids have a fixed size. The final
iterations use the original terms, with the centroids in a DataFrame, until the assignments converge.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import DEFAULT_SEED
from platewise.models.algebra import hashed_features
from platewise.models.shards import ShardedMatrix
from platewise.operators.features import normalize_vectors
from platewise.operators.ranking import top_k
from platewise.sources.scratch import (
    materialize,
    materialize_with_metrics,
    rolling_scratch,
)

_HASHED_SLOTS = 2**16
_HASHED_KMEANS_ITERATIONS = 30

# Converged when at most this fraction of vectors would improve by more than the margin if reassigned.
_REASSIGNMENT_TOLERANCE = 0.015
_MARGIN = 0.001

_SAME_DIRECTION_COSINE = 1 - 1e-9


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments and centroids.

    ``members`` has ``id``, ``cluster_id`` and ``score``; ``centres`` has ``cluster_id``, ``term`` and ``weight``.
    A cluster's id is its minimum member id, and its centroid is the mean of its L2-normalized members.
    The score is the cosine similarity between a member and its centroid.
    """

    members: DataFrame
    centres: DataFrame


def _fit_initial_clusters(unit_vectors: DataFrame, k: int, seed: int) -> DataFrame:
    features = hashed_features(unit_vectors, "weight", _HASHED_SLOTS)
    if features.isEmpty():
        return features.selectExpr("id", "0 AS cluster")
    kmeans = KMeans(
        k=k,
        distanceMeasure="cosine",
        maxIter=_HASHED_KMEANS_ITERATIONS,
        seed=seed,
        predictionCol="cluster",
    )
    return kmeans.fit(features).transform(features).select("id", "cluster")


def _compare_with_centres(
    matrix: ShardedMatrix, assignments: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-term cluster sums and each vector's cosine similarity to the centroids.

    ``score`` is the similarity to the assigned cluster, and ``best`` is the similarity to the ``nearest`` one.
    """
    one_hot = assignments.selectExpr(
        "id", f"transform(sequence(0, {k - 1}), at -> double(at = cluster)) AS vector"
    )
    cluster_sums, norms = materialize_with_metrics(
        matrix.multiply(one_hot, k, on="id", by="term"),
        **{
            f"length{cluster}": F.expr(f"sqrt(sum(pow(vector[{cluster}], 2)))")
            for cluster in range(k)
        },
    )
    cosines_sql = ", ".join(
        f"vector[{cluster}] / {norms[f'length{cluster}'] or 1}D" for cluster in range(k)
    )
    scored = assignments.join(
        matrix.multiply(cluster_sums, k, on="term", by="id"), "id"
    ).selectExpr("id", "cluster", f"array({cosines_sql}) AS cosines")
    return cluster_sums, scored.selectExpr(
        "id",
        "cluster",
        "cosines[cluster] AS score",
        "array_max(cosines) AS best",
        "int(array_position(cosines, best) - 1) AS nearest",
    )


def _reseed_empty_clusters(scored: DataFrame, empty_clusters: list[int]) -> DataFrame:
    """Reseed each empty cluster with one of the vectors least similar to their assigned centroid."""
    outliers = top_k(
        scored.filter(F.col("score") < _SAME_DIRECTION_COSINE),
        ["score", "id"],
        len(empty_clusters),
    )
    reassignments = outliers.select(
        "id", F.lit(empty_clusters)[F.col("place") - 1].alias("target")
    )
    return scored.join(F.broadcast(reassignments), "id", "left").selectExpr(
        "id", "coalesce(target, cluster) AS cluster"
    )


def cluster_vectors(
    vectors: DataFrame, k: int = 10, seed: int = DEFAULT_SEED
) -> Clustering:
    """Group vectors by cosine similarity into ``k`` non-empty clusters, at most one per distinct direction."""
    unit_vectors = materialize(
        normalize_vectors(vectors.select("id", "term", "weight"))
    )
    assignments = _fit_initial_clusters(unit_vectors, k, seed)
    matrix = ShardedMatrix(unit_vectors)
    with rolling_scratch(vectors.sparkSession) as rotate_scratch:
        while True:
            rotate_scratch()
            cluster_sums, scored = _compare_with_centres(
                matrix, materialize(assignments), k
            )
            scored, counts = materialize_with_metrics(
                scored,
                vectors=F.count("*"),
                restless=F.count_if(F.col("best") > F.col("score") + _MARGIN),
                misfits=F.count_if(F.col("score") < _SAME_DIRECTION_COSINE),
                **{
                    f"size{cluster}": F.expr(f"count_if(cluster = {cluster})")
                    for cluster in range(k)
                },
            )
            empty_clusters = [
                cluster for cluster in range(k) if not counts[f"size{cluster}"]
            ]
            if empty_clusters and counts["misfits"]:
                assignments = _reseed_empty_clusters(scored, empty_clusters)
            elif counts["restless"] > _REASSIGNMENT_TOLERANCE * counts["vectors"]:
                assignments = scored.selectExpr(
                    "id", "if(best > score, nearest, cluster) AS cluster"
                )
            else:
                break
    cluster_stats = F.broadcast(
        scored.groupBy("cluster").agg(
            F.min("id").alias("cluster_id"), F.count("*").alias("size")
        )
    )
    term_totals = cluster_sums.select(
        "term", F.posexplode("vector").alias("cluster", "total")
    ).filter("total != 0")
    return Clustering(
        scored.join(cluster_stats, "cluster").select("id", "cluster_id", "score"),
        term_totals.join(cluster_stats, "cluster").selectExpr(
            "cluster_id", "term", "total / size AS weight"
        ),
    )
