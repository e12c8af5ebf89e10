"""Queries that run the file-based jobs on CSV and text exports of the tables and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.text import count_normalized_words
from platewise.jobs import profiles, recommend, reports
from platewise.jobs.exports import REVIEW_CSV_SCHEMA, export_files
from platewise.operators.cleaning import clean_together
from platewise.operators.filters import positive_user_reviews
from platewise.operators.profiles import business_profiles, concat_by_key
from platewise.operators.spelling import fit_spelling
from platewise.session import run_concurrently
from platewise.sources.files import read_counts_text, read_csv_multiline
from platewise.sources.outputs import output_folder
from platewise.sources.scratch import scratch_folder
from platewise.sources.tables import read_table, read_tables

__all__ = [
    "word_count",
    "top_users",
    "group_user_reviews",
    "group_business_reviews",
    "fit_spelling_model",
    "clean_user_profiles",
    "clean_business_profiles",
    "recommend_from_profiles",
    "recommend_from_reviews",
    "measure_sampling_loss",
    "export_reviews_csv",
]


def _export_raw_files(spark: SparkSession, sf_dir: str, *names: str) -> list[str]:
    """Export every row of the named tables in the file jobs' input formats."""
    return export_files(spark, sf_dir, scratch_folder(spark, "raw"), *names)


def _all_user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build user profiles from positive reviews, excluding empty ids because CSV cannot distinguish them from null."""
    return concat_by_key(
        positive_user_reviews(read_table(spark, sf_dir, "reviews")).filter(
            "user_id != ''"
        ),
        "user_id",
    )


def _busy_restaurant_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    businesses, reviews = read_tables(spark, sf_dir, "businesses", "reviews")
    return business_profiles(businesses.filter("business_id != ''"), reviews)


def _run_cleaning_job(
    job: Callable, spark: SparkSession, sf_dir: str, group: Callable, key: str
) -> DataFrame:
    """Write the grouped profiles, run a cleaning job on them, and read its output with word counts."""
    folder = output_folder(spark)
    _, spelling_files = run_concurrently(
        spark,
        lambda: profiles.write_profiles(group(spark, sf_dir), f"{folder}/grouped", key),
        lambda: _export_raw_files(spark, sf_dir, "corpus_lines", "word_list"),
    )
    job(spark, f"{folder}/grouped", *spelling_files, f"{folder}/cleaned")
    cleaned = profiles.read_profiles(spark, f"{folder}/cleaned", key)
    return cleaned.select(
        key, count_normalized_words("reviews").alias("n_words"), "reviews"
    )


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return case-sensitive word counts for the corpus."""
    folder = output_folder(spark)
    reports.word_count(
        spark, *_export_raw_files(spark, sf_dir, "corpus_lines"), f"{folder}/counts"
    )
    return read_counts_text(spark, f"{folder}/counts")


def top_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten user rows with the highest declared review count."""
    folder = output_folder(spark)
    return reports.top_users(
        spark, *_export_raw_files(spark, sf_dir, "reviewers"), f"{folder}/top"
    )


def group_user_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build text profiles for ten users who have exactly 100 positive reviews."""
    folder = output_folder(spark)
    profiles.group_user_reviews(
        spark, *_export_raw_files(spark, sf_dir, "reviews"), f"{folder}/profiles"
    )
    return profiles.read_profiles(spark, f"{folder}/profiles", "user_id")


def group_business_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build text profiles for open restaurants with at least 1000 reviews, from a 10% sample of their reviews."""
    folder = output_folder(spark)
    input_paths = _export_raw_files(spark, sf_dir, "businesses", "reviews")
    return profiles.group_business_reviews(
        spark, *input_paths, f"{folder}/profiles"
    ).withColumnRenamed("n_reviews", "n_drawn")


def fit_spelling_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the spelling model, returning each known word, its training frequency and whether it is in the word list."""
    folder = output_folder(spark)
    input_paths = _export_raw_files(spark, sf_dir, "corpus_lines", "word_list")
    return profiles.fit_spelling_model(spark, *input_paths, f"{folder}/model")


def clean_user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spell-correct and stem each user's positive reviews."""
    return _run_cleaning_job(
        profiles.clean_user_profiles, spark, sf_dir, _all_user_profiles, "user_id"
    )


def clean_business_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spell-correct and stem the sampled reviews of frequently reviewed restaurants."""
    return _run_cleaning_job(
        profiles.clean_business_profiles,
        spark,
        sf_dir,
        _busy_restaurant_profiles,
        "business_id",
    )


def recommend_from_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each known user to the most similar frequently reviewed restaurant, using cleaned profile files."""
    folder = output_folder(spark)
    *grouped, lookup_paths = run_concurrently(
        spark,
        lambda: _all_user_profiles(spark, sf_dir),
        lambda: _busy_restaurant_profiles(spark, sf_dir),
        lambda: _export_raw_files(spark, sf_dir, "businesses", "reviewers"),
    )
    users, restaurants = clean_together(
        grouped, fit_spelling(*read_tables(spark, sf_dir, "corpus_lines", "word_list"))
    )
    profiles.write_profiles(users, f"{folder}/users", "user_id")
    profiles.write_profiles(restaurants, f"{folder}/businesses", "business_id")
    input_paths = (f"{folder}/users", f"{folder}/businesses", *lookup_paths)
    return recommend.recommend_from_profiles(
        spark, *input_paths, f"{folder}/recommendations"
    )


def recommend_from_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the raw files and return recommendations, with names, for the ten-user cohort."""
    folder = output_folder(spark)
    input_paths = _export_raw_files(
        spark, sf_dir, "reviews", "businesses", "reviewers", "corpus_lines", "word_list"
    )
    return recommend.recommend_from_reviews(spark, *input_paths, f"{folder}/stages")


def measure_sampling_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's match after zero, one and both restaurant sampling stages, with its unsampled score."""
    return recommend.measure_sampling_loss(
        spark, sf_dir, f"{output_folder(spark)}/runs", keep_unmatched=True
    )


def export_reviews_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the reviews through CSV. Values are preserved, except that empty strings become null."""
    (csv_path,) = export_files(spark, sf_dir, output_folder(spark), "reviews")
    return read_csv_multiline(spark, csv_path, REVIEW_CSV_SCHEMA)
