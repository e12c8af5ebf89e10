"""Item-item restaurant similarity based on co-likes, independent of review text.

Most users like few restaurants, so their pairs come from a self-join on the user. Heavy users would
make that join grow quadratically, so they go through a tiled matrix multiplication that returns only
each restaurant's top matches. No other pair can reach the top k unless a regular user also likes both.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.operators.counting import count_by_key
from platewise.operators.filters import positive_user_reviews, restaurant_reviews
from platewise.operators.joins import semi_join, join_dimension
from platewise.operators.ranking import top_scores_per_group
from platewise.operators.similarity import score_pairs, top_matches
from platewise.operators.tiles import Packed
from platewise.sources.scratch import materialize

_PAIR_KEY = ["left_id", "right_id"]


def top_co_liked_restaurants(
    reviews: DataFrame, businesses: DataFrame, k: int = 5
) -> DataFrame:
    """Return each open restaurant's top ``k`` matches by cosine similarity of the sets of users who like them.

    A like is a positive review. The output has ``business_id``, ``place``, ``other_id``, ``n_shared``
    (the number of users in common) and ``score``. All users are counted, and ties are broken by lowest id.
    """
    positive_reviews = restaurant_reviews(
        positive_user_reviews(reviews).select("user_id", "business_id"), businesses
    )
    likes = materialize(
        positive_reviews.selectExpr("business_id AS id", "user_id AS term").distinct()
    )
    like_counts = materialize(count_by_key(likes, "id"))
    heavy_users = materialize(
        count_by_key(likes, "term").filter(
            F.col("n") > settings.CANDIDATE_BLOCK.of(likes.sparkSession)
        )
    )

    regular_likes = join_dimension(likes, heavy_users, "term", "left_anti", rows="n")
    pairs = regular_likes.selectExpr("term", "id AS left_id").join(
        regular_likes.selectExpr("term", "id AS right_id"), "term"
    )
    pair_counts = pairs.groupBy(_PAIR_KEY).agg(F.count("*").alias("n_shared"))
    if not heavy_users.isEmpty():
        heavy_likes = materialize(
            join_dimension(
                join_dimension(likes, heavy_users, "term", "left_semi", rows="n"),
                like_counts,
                "id",
                rows="n",
            )
        )
        scaled, unscaled = (
            Packed.of(heavy_likes.withColumn("weight", weight))
            for weight in (1 / F.sqrt("n"), F.lit(1.0))
        )
        top_heavy_pairs = top_matches(scaled, scaled, k + 1, unit=False).select(
            *_PAIR_KEY, F.lit(0).alias("n_shared")
        )
        candidates = materialize(
            pair_counts.union(top_heavy_pairs)
            .groupBy(_PAIR_KEY)
            .agg(F.sum("n_shared").alias("n_shared"))
        )
        heavy_candidates = reduce(
            lambda df, id_col: semi_join(df, unscaled.ids().toDF(id_col), id_col),
            _PAIR_KEY,
            candidates,
        )
        with_heavy_counts = candidates.join(
            score_pairs(materialize(heavy_candidates), unscaled, unscaled, unit=False),
            _PAIR_KEY,
            "left",
        )
        pair_counts = with_heavy_counts.selectExpr(
            *_PAIR_KEY, "n_shared + bigint(coalesce(score, 0)) AS n_shared"
        )

    pair_stats = pair_counts.filter("left_id != right_id")
    for id_col in _PAIR_KEY:
        pair_stats = join_dimension(
            pair_stats,
            like_counts.toDF(id_col, f"{id_col}_fans"),
            id_col,
            costly=True,
            rows=f"{id_col}_fans",
        )
    scored = pair_stats.withColumn(
        "score", F.expr("n_shared / sqrt(double(left_id_fans) * right_id_fans)")
    )
    top_pairs = top_scores_per_group(scored, "left_id", "score", "right_id", k)
    return top_pairs.selectExpr(
        "left_id AS business_id", "place", "right_id AS other_id", "n_shared", "score"
    )
