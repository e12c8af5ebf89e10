"""Build and clean text profiles from CSV reviews.

A job's ``escape`` and ``line_per_record`` options set the dialect of its CSV inputs; see ``read_validated_csv``.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.csv_text import DOUBLED_QUOTES
from platewise.functions.hashing import DEFAULT_SEED
from platewise.models.cleaner import apply_cleaner
from platewise.operators.cleaning import clean_text
from platewise.operators.profiles import (
    BUSY_RESTAURANT_REVIEWS,
    COHORT_SIZE,
    PROLIFIC_USER_REVIEWS,
    business_profiles,
    user_profiles,
)
from platewise.operators.sampling import DEFAULT_FRACTION
from platewise.operators.spelling import MODEL_SCHEMA, fit_spelling
from platewise.session import run_concurrently
from platewise.sources.files import read_validated_csv, read_lines, write_csv
from platewise.sources.filesystem import exists, require_absent
from platewise.sources.scratch import materialize
from platewise.sources.tables import write_table

REVIEW_ORDER = "position"


def load_reviews(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Parse CSV reviews once and materialize them, since both counting and grouping read them.

    ``position`` sorts numeric ids numerically and other ids lexicographically. If the file has no
    ``review_id`` column, ids are generated by hashing each row.
    """
    raw = read_validated_csv(spark, path, **csv_options)
    if "review_id" not in raw.columns:
        raw = raw.withColumn("review_id", F.md5(F.to_json(F.struct("*"))))
    columns = [
        name
        for name in ("review_id", "user_id", "business_id", "stars", "text")
        if name in raw.columns
    ]
    return materialize(raw.select(columns)).withColumn(
        REVIEW_ORDER,
        F.expr("struct(try_cast(review_id AS bigint) AS number, review_id)"),
    )


def read_profiles(spark: SparkSession, path: str, key: str, **csv_options) -> DataFrame:
    """Read a CSV directory with the key and ``reviews`` columns. Missing text becomes an empty string."""
    return read_validated_csv(
        spark, path, f"{key} string, reviews string", **csv_options
    ).fillna("", ["reviews"])


def write_profiles(profiles: DataFrame, path: str, key: str) -> None:
    write_csv(profiles.select(key, "reviews"), path)


def learn_spelling(spark: SparkSession, training: str, dictionary: str) -> DataFrame:
    return fit_spelling(
        read_lines(spark, training), read_lines(spark, dictionary, "word")
    )


def group_user_reviews(
    spark: SparkSession,
    reviews: str,
    output: str,
    *,
    n_reviews: int = PROLIFIC_USER_REVIEWS,
    n_users: int | None = COHORT_SIZE,
    at_least: bool = False,
    seed: int | None = None,
    escape: str = DOUBLED_QUOTES,
    line_per_record: bool = False,
) -> None:
    """Write one profile of positive reviews for each user in a small cohort."""
    require_absent(spark, output)
    reviews_df = load_reviews(
        spark, reviews, escape=escape, line_per_record=line_per_record
    )
    write_profiles(
        user_profiles(reviews_df, n_reviews, n_users, at_least, seed, REVIEW_ORDER),
        output,
        "user_id",
    )


def group_business_reviews(
    spark: SparkSession,
    businesses: str,
    reviews: str,
    output: str,
    *,
    min_reviews: int = BUSY_RESTAURANT_REVIEWS,
    fraction: float | None = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    escape: str = DOUBLED_QUOTES,
    line_per_record: bool = False,
) -> DataFrame:
    """Write one profile for each frequently reviewed open restaurant, from a sample of its reviews."""
    require_absent(spark, output)
    csv_options = {"escape": escape, "line_per_record": line_per_record}
    businesses_df, reviews_df = run_concurrently(
        spark,
        lambda: read_validated_csv(spark, businesses, **csv_options),
        lambda: load_reviews(spark, reviews, **csv_options),
    )
    profiles = materialize(
        business_profiles(
            businesses_df, reviews_df, min_reviews, fraction, seed, REVIEW_ORDER
        )
    )
    write_profiles(profiles, output, "business_id")
    return profiles


def fit_spelling_model(
    spark: SparkSession, training: str, dictionary: str, output: str
) -> DataFrame:
    """Fit the spelling vocabulary from a training text and a word list, and save it as a table."""
    require_absent(spark, output)
    return write_table(learn_spelling(spark, training, dictionary), output)


def clean_user_profiles(
    spark: SparkSession,
    profiles: str,
    training: str,
    dictionary: str,
    output: str,
    *,
    escape: str = DOUBLED_QUOTES,
    line_per_record: bool = False,
) -> None:
    """Tokenize, normalize, spell-correct and stem user profiles."""
    require_absent(spark, output)
    raw = read_profiles(
        spark, profiles, "user_id", escape=escape, line_per_record=line_per_record
    )
    write_profiles(
        clean_text(raw, learn_spelling(spark, training, dictionary)), output, "user_id"
    )


def clean_business_profiles(
    spark: SparkSession,
    profiles: str,
    training: str,
    dictionary: str,
    output: str,
    *,
    escape: str = DOUBLED_QUOTES,
    line_per_record: bool = False,
) -> None:
    """Tokenize, normalize, spell-correct and stem business profiles."""
    require_absent(spark, output)
    raw = read_profiles(
        spark, profiles, "business_id", escape=escape, line_per_record=line_per_record
    )
    write_profiles(
        clean_text(raw, learn_spelling(spark, training, dictionary)),
        output,
        "business_id",
    )


def clean_with_model(
    spark: SparkSession,
    profiles: str,
    model: str,
    output: str,
    *,
    key: str = "user_id",
    escape: str = DOUBLED_QUOTES,
    line_per_record: bool = False,
) -> None:
    """Clean profiles without refitting, using a saved cleaning pipeline or the output of fit-spelling-model."""
    require_absent(spark, output)
    raw = read_profiles(
        spark, profiles, key, escape=escape, line_per_record=line_per_record
    )
    if exists(spark, f"{model}/stages"):
        cleaned = apply_cleaner(PipelineModel.load(model), raw, "reviews")
    else:
        cleaned = clean_text(raw, spark.read.schema(MODEL_SCHEMA).parquet(model))
    write_profiles(cleaned, output, key)
