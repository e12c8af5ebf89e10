"""Measure how sampling restaurant data affects each user's recommendation.

Each run gives the same results as chaining the grouping, cleaning and matching jobs. Runs operate on term
counts, so the vocabulary is cleaned only once and a restaurant's profile never has to fit in a single value.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import DEFAULT_FEATURES
from platewise.operators.documents import Documents, user_documents
from platewise.operators.features import weigh
from platewise.operators.filters import project_keyed_text
from platewise.operators.profiles import (
    BUSY_RESTAURANT_REVIEWS,
    frequently_reviewed_restaurants,
)
from platewise.operators.recommend import (
    as_recommendations,
    cleaned_counts,
    sampled_vectors_from_counts,
)
from platewise.operators.sampling import sample_with_replacement
from platewise.operators.similarity import score_pairs, top_matches
from platewise.operators.tiles import Packed
from platewise.session import run_concurrently, map_concurrently
from platewise.sources.scratch import materialize


class SamplingFractions(NamedTuple):
    """Sampling fractions for restaurant reviews and profiles, applied in that order. None disables sampling."""

    reviews: float | None = None
    profiles: float | None = None


def sampling_loss(
    user_reviews: DataFrame,
    reviews: DataFrame,
    businesses: DataFrame,
    spelling: DataFrame,
    runs: Mapping[str, SamplingFractions],
    min_reviews: int = BUSY_RESTAURANT_REVIEWS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return the best frequently reviewed restaurant per ``run`` and user, with ``score`` and unsampled ``whole_score``."""
    spark = reviews.sparkSession
    user_docs = user_documents(user_reviews)
    restaurant_ids = materialize(
        frequently_reviewed_restaurants(reviews, businesses, min_reviews).selectExpr(
            "business_id AS id"
        )
    )

    def build_restaurant_docs(fraction: float | None) -> Documents:
        sampled_reviews = (
            reviews
            if fraction is None
            else sample_with_replacement(reviews, "review_id", fraction)
        )
        return Documents(
            project_keyed_text(sampled_reviews, "business_id"), restaurant_ids
        )

    docs_by_fraction = {
        fractions.reviews: build_restaurant_docs(fractions.reviews)
        for fractions in (SamplingFractions(), *runs.values())
    }
    user_counts, *restaurant_counts = cleaned_counts(
        [user_docs, *docs_by_fraction.values()], spelling, DEFAULT_FEATURES
    )
    counts_by_fraction = dict(zip(docs_by_fraction, restaurant_counts))

    def build_vectors(fractions: SamplingFractions) -> Packed:
        tf = counts_by_fraction[fractions.reviews]
        ids = docs_by_fraction[fractions.reviews].ids()
        if fractions.profiles is None:
            return Packed.of(weigh(tf))
        return Packed.of(
            sampled_vectors_from_counts(tf.stored().rows, ids, fractions.profiles)
        )

    user_vectors, baseline_vectors = run_concurrently(
        spark,
        lambda: Packed.of(weigh(user_counts)),
        lambda: build_vectors(SamplingFractions()),
    )

    def evaluate_run(run_name: str) -> DataFrame:
        if runs[run_name] == SamplingFractions():
            matches = top_matches(user_vectors, baseline_vectors).withColumn(
                "whole_score", F.col("score")
            )
        else:
            matches = materialize(
                top_matches(user_vectors, build_vectors(runs[run_name]))
            )
            baseline_scores = score_pairs(
                matches, user_vectors, baseline_vectors
            ).withColumnRenamed("score", "whole_score")
            matches = matches.join(
                baseline_scores, ["left_id", "right_id"], "left"
            ).fillna(0.0, ["whole_score"])
        if keep_unmatched:
            matches = user_docs.ids().toDF("left_id").join(matches, "left_id", "left")
        return as_recommendations(
            matches.select(
                F.lit(run_name).alias("run"),
                "left_id",
                "right_id",
                "score",
                "whole_score",
            )
        )

    return reduce(DataFrame.union, map_concurrently(spark, evaluate_run, runs))
