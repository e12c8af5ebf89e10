"""Low-cost approximate statistics for sizing the feature space, the stop word list and executor memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import sketches
from platewise.operators.features import stack_vectors
from platewise.operators.filters import project_keyed_text
from platewise.operators.skew import repartition_if_small
from platewise.operators.text import listed_words
from platewise.plans.vectors import read_profile_documents
from platewise.sources.tables import read_table, read_tables

__all__ = [
    "approx_vocabulary_size",
    "approx_frequent_words",
    "approx_profile_size_quantiles",
]

PERCENTILES = (50, 75, 90, 99, 100)


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct words in reviews, per business and overall."""
    reviews = repartition_if_small(read_table(spark, sf_dir, "reviews")).filter(
        F.isnotnull("business_id")
    )
    per_business, overall = sketches.estimate_vocabulary_sizes(
        project_keyed_text(reviews, "business_id")
    )
    businesses = per_business.selectExpr(
        "'business' AS scope", "id AS business_id", "n_words", "n_distinct"
    )
    return businesses.unionByName(
        overall.selectExpr("'all' AS scope", "'' AS business_id", "*")
    )


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of review text, flagging those already in the stop word list."""
    reviews, stop_words = read_tables(spark, sf_dir, "reviews", "stop_words")
    flags = listed_words(stop_words).withColumn("listed", F.lit(True))
    return (
        sketches.frequent_words(repartition_if_small(reviews))
        .join(flags, "word", "left")
        .fillna(False, ["listed"])
    )


def approx_profile_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of profile length in words, for users and for restaurants."""
    return stack_vectors(
        *(
            sketches.length_quantiles(docs, PERCENTILES)
            for docs in read_profile_documents(spark, sf_dir)
        )
    )
