"""Recommendation queries for all users, with variants and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import recommend as jobs
from platewise.jobs.refresh import StoredRecommendations
from platewise.operators import evaluation, recommend
from platewise.operators.documents import restaurant_documents
from platewise.operators.popularity import popular_nearby
from platewise.operators.recommend import (
    as_recommendations,
    best_restaurants,
    profile_vectors,
)
from platewise.operators.routing import approximate_best_match
from platewise.operators.similarity import top_matches
from platewise.plans.vectors import read_profile_documents
from platewise.session import run_concurrently
from platewise.sources.outputs import output_folder
from platewise.sources.scratch import materialize_with_cleanup
from platewise.sources.tables import read_table, read_tables, write_table

__all__ = [
    "recommend_everyone",
    "recommend_sampled_candidates",
    "recommend_unvisited",
    "recommend_pruned_vocabulary",
    "recommend_shared_idf",
    "recommend_in_home_city",
    "recommend_popular_nearby",
    "approx_best_match",
    "restaurant_audience",
    "explain_recommendations",
    "recommendation_concentration",
    "holdout_hit_rate",
    "compare_recommenders",
    "similarity_by_later_rating",
    "refresh_recommendations",
]

LIST_LENGTH = 5
AUDIENCE_SIZE = 10
EXPLAINING_WORDS = 5


def read_reviews_and_businesses(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "reviews", "businesses")


def recommend_everyone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend one open restaurant per user from fully cleaned text, with no threshold, cohort or sampling."""
    return jobs.recommend_everyone(spark, sf_dir, f"{output_folder(spark)}/everyone")


def recommend_sampled_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's best match in a deterministic 10% sample of restaurants, at a tenth of the cost."""
    users, restaurants = read_profile_documents(spark, sf_dir)
    return best_restaurants(
        *run_concurrently(
            spark,
            lambda: recommend.document_vectors(users),
            lambda: recommend.sampled_vectors(restaurants),
        )
    )


def recommend_unvisited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the five most similar open restaurants that each user has not reviewed."""
    reviews, businesses = read_reviews_and_businesses(spark, sf_dir)
    recommendations = recommend.best_unvisited_restaurants(
        reviews, *profile_vectors(reviews, businesses), LIST_LENGTH
    )
    return write_table(recommendations, f"{output_folder(spark)}/unvisited")


def recommend_pruned_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's best match after removing stop words and terms found in most restaurant profiles."""
    stop_words = read_table(spark, sf_dir, "stop_words")
    return best_restaurants(
        *recommend.pruned_vectors(*read_profile_documents(spark, sf_dir), stop_words)
    )


def recommend_shared_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's best match using a single IDF model for users and restaurants."""
    return best_restaurants(
        *recommend.shared_idf_vectors(*read_profile_documents(spark, sf_dir))
    )


def recommend_in_home_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's best match in their most-reviewed city."""
    return recommend.recommend_in_home_city(*read_reviews_and_businesses(spark, sf_dir))


def recommend_popular_nearby(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the five most-liked unvisited home-city restaurants, even to users with no positive review text."""
    return popular_nearby(*read_reviews_and_businesses(spark, sf_dir), LIST_LENGTH)


def approx_best_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's approximate best match, for use when all-pairs scoring is too expensive."""
    return as_recommendations(
        approximate_best_match(
            *profile_vectors(*read_reviews_and_businesses(spark, sf_dir))
        )
    )


def restaurant_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each open restaurant's ten most similar users who have not reviewed it."""
    reviews, businesses = read_reviews_and_businesses(spark, sf_dir)
    users, restaurants = profile_vectors(reviews, businesses)
    reviewed_pairs = reviews.selectExpr("business_id AS left_id", "user_id AS right_id")
    audience = top_matches(restaurants, users, AUDIENCE_SIZE, exclude=reviewed_pairs)
    return audience.selectExpr(
        "left_id AS business_id", "place", "right_id AS user_id", "score"
    )


def explain_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five terms that contribute most to the score of each user's best match."""
    return recommend.explain_matches(
        *profile_vectors(*read_reviews_and_businesses(spark, sf_dir)), EXPLAINING_WORDS
    )


def recommendation_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users each restaurant is recommended to, and how many of them have already reviewed it."""
    reviews, businesses = read_reviews_and_businesses(spark, sf_dir)
    candidate_ids = restaurant_documents(reviews, businesses).ids().toDF("business_id")
    matches = materialize_with_cleanup(
        spark, lambda: best_restaurants(*profile_vectors(reviews, businesses))
    )
    return evaluation.concentration(matches, reviews, candidate_ids)


def holdout_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each user's holdout likes (2024 onward) found in their top ten recommendations from earlier data."""
    return evaluation.holdout_hits(
        evaluation.Holdout.split(*read_reviews_and_businesses(spark, sf_dir))
    )


def compare_recommenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the text-based recommender with popularity baselines on the holdout set."""
    reviews, businesses = read_reviews_and_businesses(spark, sf_dir)
    return evaluation.compare_with_popularity(
        evaluation.Holdout.split(reviews, businesses), businesses
    )


def similarity_by_later_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean training-set similarity between users and newly reviewed restaurants, by holdout rating."""
    return evaluation.similarity_by_rating(
        evaluation.Holdout.split(*read_reviews_and_businesses(spark, sf_dir))
    )


def refresh_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge incoming files without refitting and return each user's old and new best match with a change status."""
    store = StoredRecommendations(
        output_folder(spark), *read_reviews_and_businesses(spark, sf_dir)
    )
    store.refresh(*read_tables(spark, sf_dir, "review_files", "business_files"))
    return store.read()
