"""Filters and projections for businesses and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import NEUTRAL_RATING, is_above
from platewise.operators.joins import semi_join

RESTAURANT = "Restaurant"


def filter_open(businesses: DataFrame) -> DataFrame:
    """Keep businesses whose ``is_open`` is exactly ``'1'``."""
    return businesses.filter(F.col("is_open") == "1")


def filter_category(businesses: DataFrame, category: str = RESTAURANT) -> DataFrame:
    """Keep businesses whose ``categories`` contain ``category`` as a case-sensitive substring."""
    return businesses.filter(F.col("categories").contains(category))


def filter_positive(reviews: DataFrame, threshold: int = NEUTRAL_RATING) -> DataFrame:
    """Keep reviews rated strictly above ``threshold``. Rows with unparseable ``stars`` are dropped."""
    return reviews.filter(is_above("stars", threshold))


def open_restaurant_ids(businesses: DataFrame) -> DataFrame:
    """Return the distinct business ids with at least one row that is both open and a restaurant."""
    return filter_category(filter_open(businesses)).select("business_id").distinct()


def restaurant_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return all reviews of open restaurants, regardless of rating."""
    return semi_join(reviews, open_restaurant_ids(businesses), "business_id")


def positive_user_reviews(reviews: DataFrame) -> DataFrame:
    """Return positive reviews with a non-null ``user_id``, used to build user profiles."""
    return filter_positive(reviews).filter(F.isnotnull("user_id"))


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select ``review_id`` and ``columns``, one row per review. Assumes redelivered records are exact duplicates."""
    return reviews.select("review_id", *columns).distinct()


def review_texts(reviews: DataFrame) -> DataFrame:
    """Return one ``text`` per review, partitioned by ``review_id`` so that joins on it do not reshuffle the text."""
    return reviews.select("review_id", "text").dropDuplicates(["review_id"])


def project_keyed_text(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Project ``df`` to the document schema: ``id`` and ``text``. Rows with the same id form one document."""
    return df.select(F.col(key).alias("id"), F.col(text_col).alias("text"))
