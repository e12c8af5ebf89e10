"""Queries that build term counts, TF-IDF weights and an indexed term matrix from profiles."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.hashing import DEFAULT_FEATURES
from platewise.operators import features, matrix
from platewise.operators.documents import (
    Documents,
    restaurant_documents,
    user_documents,
)
from platewise.operators.features import (
    BUSINESS,
    USER,
    stack_vectors,
    term_frequency,
    normalize_vectors,
)
from platewise.operators.ranking import top_scores_per_group
from platewise.operators.recommend import document_vectors, vectors_per_side
from platewise.plans.text import review_vocabulary
from platewise.session import run_concurrently, map_concurrently
from platewise.sources.outputs import output_folder
from platewise.sources.tables import read_tables, write_table

__all__ = [
    "hashed_term_frequency",
    "hash_collisions",
    "fit_idf",
    "tfidf_weights",
    "index_profiles",
    "transpose_term_matrix",
    "restaurant_keywords",
]

FEATURE_BITS = (10, 12, 14, 16, 18, 20)
KEYWORDS = 10


def read_profile_documents(
    spark: SparkSession, sf_dir: str
) -> tuple[Documents, Documents]:
    reviews, businesses = read_tables(spark, sf_dir, "reviews", "businesses")
    return user_documents(reviews), restaurant_documents(reviews, businesses)


def _build_both_sides(
    spark: SparkSession, sf_dir: str, build: Callable[[Documents], DataFrame]
) -> DataFrame:
    return stack_vectors(
        *map_concurrently(spark, build, read_profile_documents(spark, sf_dir))
    )


def hashed_term_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw term counts over 2^20 hash buckets for every user and restaurant profile."""
    counts = _build_both_sides(
        spark,
        sf_dir,
        lambda docs: term_frequency(docs, num_features=DEFAULT_FEATURES).rows,
    )
    return counts.withColumnRenamed("term", "bucket")


def hash_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure vocabulary hash collisions for each feature space size."""
    return features.hash_collisions(review_vocabulary(spark, sf_dir), FEATURE_BITS)


def fit_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the user and restaurant IDF models, with and without zeroing words that occur in only one profile."""

    def fit_model(docs: Documents) -> DataFrame:
        tf = term_frequency(docs)
        plain_idf = features.inverse_document_frequency(tf.n_documents, min_doc_freq=0)
        n_profiles = F.lit(tf.n_documents).cast("bigint")
        return features.fit_idf(tf).select(
            F.col("term").alias("word"),
            n_profiles.alias("n_profiles"),
            "df",
            plain_idf.alias("idf_plain"),
            "idf",
        )

    return write_table(
        _build_both_sides(spark, sf_dir, fit_model), f"{output_folder(spark)}/models"
    )


def tfidf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each profile's non-zero TF-IDF weights, both raw and L2-normalized."""
    weights = _build_both_sides(
        spark,
        sf_dir,
        lambda docs: normalize_vectors(document_vectors(docs), "unit_weight"),
    )
    return weights.withColumnRenamed("term", "word")


def index_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each profile a row index in the stacked matrix, users first."""
    return matrix.index_profiles(*read_profile_documents(spark, sf_dir))


def transpose_term_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one sparse row per word, with the indices of the profiles that contain it and its weight in each."""
    docs = read_profile_documents(spark, sf_dir)
    index, (users, restaurants) = run_concurrently(
        spark, lambda: matrix.index_profiles(*docs), lambda: vectors_per_side(*docs)
    )
    indexed = matrix.number_vectors(users, index, USER).unionByName(
        matrix.number_vectors(restaurants, index, BUSINESS)
    )
    by_word = matrix.transpose(
        indexed.selectExpr("id AS row", "term AS col", "weight AS value")
    )
    rows = matrix.whole_rows(matrix.row_segments(by_word))
    return rows.selectExpr(
        "row AS word", "bigint(size(positions)) AS n", "positions", "values AS weights"
    )


def restaurant_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten words by TF-IDF weight in each open restaurant's reviews."""
    _, restaurants = read_profile_documents(spark, sf_dir)
    top_terms = top_scores_per_group(
        document_vectors(restaurants), "id", "weight", "term", KEYWORDS
    )
    return top_terms.selectExpr(
        "id AS business_id", "place", "term AS word", "tf", "weight"
    )
