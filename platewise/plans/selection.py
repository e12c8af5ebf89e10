"""Queries that filter, sample and group the users, restaurants and reviews used to build profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.hashing import DEFAULT_SEED
from platewise.functions.numbers import parse_decimal
from platewise.operators.counting import (
    count_by_key,
    keys_with_min_count,
    size_coverage,
)
from platewise.operators.documents import restaurant_documents, user_documents
from platewise.operators.features import stack_vectors
from platewise.operators.filters import (
    deduplicate_reviews,
    filter_positive,
    positive_user_reviews,
    open_restaurant_ids,
    review_texts,
)
from platewise.operators.joins import min_name_per_id, join_dimension
from platewise.operators.profiles import (
    COHORT_SIZE,
    PROLIFIC_USER_REVIEWS,
    frequently_reviewed_restaurants,
    concat_by_key,
    concat_in_pieces,
)
from platewise.operators.ranking import take_keys
from platewise.operators.sampling import sample_each_row, sample_per_group
from platewise.sources.outputs import output_folder
from platewise.sources.scratch import materialize, materialize_with_metrics
from platewise.sources.tables import read_table, read_tables, sql_over_view, write_table

__all__ = [
    "top_users_text_order",
    "open_restaurants",
    "positive_reviews",
    "busy_restaurant_reviews",
    "sample_reviews",
    "sample_reviews_per_restaurant",
    "random_user_cohort",
    "threshold_coverage",
    "user_profiles_all",
    "restaurant_profile_pieces",
]

REVIEWS_PER_RESTAURANT = 100


def top_users_text_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten users, sorting review counts as strings (998 above 1000) to match legacy reports."""
    order_by = (
        "ORDER BY review_count DESC NULLS LAST, user_id NULLS LAST, name NULLS LAST"
    )
    top_ten = f"SELECT user_id, name, review_count FROM users {order_by} LIMIT 10"
    statement = (
        f"SELECT bigint(row_number() OVER ({order_by})) AS place, * FROM ({top_ten})"
    )
    return sql_over_view(read_table(spark, sf_dir, "reviewers"), "users", statement)


def open_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the restaurants eligible for recommendation, with their names and review counts."""
    businesses, reviews = read_tables(spark, sf_dir, "businesses", "reviews")
    names = min_name_per_id(businesses, "business_id").join(
        open_restaurant_ids(businesses), "business_id", "left_semi"
    )
    return names.join(
        count_by_key(reviews, "business_id", "n_reviews"), "business_id", "left"
    ).fillna(0, ["n_reviews"])


def positive_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user, rating and text of each review with more than three stars."""
    positive = filter_positive(read_table(spark, sf_dir, "reviews"))
    return positive.select(
        "review_id",
        "user_id",
        parse_decimal("stars").alias("rating"),
        F.col("text").alias("reviews"),
    )


def busy_restaurant_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all reviews of open restaurants with at least 1000 reviews."""
    reviews, businesses = read_tables(spark, sf_dir, "reviews", "businesses")
    joined = join_dimension(
        reviews,
        materialize(frequently_reviewed_restaurants(reviews, businesses)),
        "business_id",
    )
    return joined.selectExpr("review_id", "business_id", "text", "n AS n_reviews")


def sample_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of all review rows, with replacement."""
    reviews = read_table(spark, sf_dir, "reviews").select(
        "review_id", "business_id", "text"
    )
    return sample_each_row(reviews, "review_id").select(
        "review_id", "draw", "business_id", "text"
    )


def sample_reviews_per_restaurant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample up to 100 reviews per open restaurant to limit skew in profile sizes."""
    reviews, businesses = read_tables(spark, sf_dir, "reviews", "businesses")
    sampled = sample_per_group(
        deduplicate_reviews(reviews, "business_id"),
        "business_id",
        "review_id",
        REVIEWS_PER_RESTAURANT,
    )
    restaurant_sample = sampled.join(open_restaurant_ids(businesses), "business_id")
    return restaurant_sample.join(review_texts(reviews), "review_id").select(
        "business_id", "place", "review_id", "text"
    )


def random_user_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of ten users with at least 100 positive reviews."""
    positive = positive_user_reviews(read_table(spark, sf_dir, "reviews"))
    eligible, metrics = materialize_with_metrics(
        keys_with_min_count(positive, "user_id", PROLIFIC_USER_REVIEWS),
        users=F.count("*"),
    )
    cohort = take_keys(eligible, "user_id", COHORT_SIZE, DEFAULT_SEED)
    return cohort.selectExpr(
        "user_id", "place", "n AS n_positive", f"{metrics['users']}L AS n_eligible"
    )


def threshold_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users, restaurants and reviews retained at each possible review-count threshold."""
    reviews, businesses = read_tables(spark, sf_dir, "reviews", "businesses")
    return stack_vectors(
        size_coverage(user_documents(reviews).sizes()),
        size_coverage(restaurant_documents(reviews, businesses).sizes()),
    )


def user_profiles_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each user's positive reviews into one document."""
    profiles = concat_by_key(
        positive_user_reviews(read_table(spark, sf_dir, "reviews")), "user_id"
    )
    return write_table(profiles, f"{output_folder(spark)}/users")


def restaurant_profile_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each open restaurant's reviews in chunks of up to 1000 to bound row size."""
    reviews, businesses = read_tables(spark, sf_dir, "reviews", "businesses")
    chunks = concat_in_pieces(
        reviews, "business_id", only=open_restaurant_ids(businesses)
    )
    return write_table(chunks, f"{output_folder(spark)}/pieces")
