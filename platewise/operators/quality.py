"""Data quality checks on reviews and delivered files, run before building profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import is_above, rating, whole_number
from platewise.functions.text import has_letter
from platewise.operators.joins import join_dimension

REPEATED = "repeated"


def _flag_orphan_reviews(
    reviews: DataFrame, dimension_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Return each ``review_id`` whose non-null key is missing from ``dimension_df``, with ``flag_col`` set to true."""
    orphans = join_dimension(
        reviews.select("review_id", key).dropna(),
        dimension_df.select(key).distinct(),
        key,
        "left_anti",
    )
    return orphans.select("review_id").distinct().withColumn(flag_col, F.lit(True))


def flag_review_problems(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate reviews, adding each one's row count as ``n_rows`` and an array of failed checks as ``problems``.

    Foreign keys are checked separately from the text, so the text is shuffled only once.
    """
    flagged_df = (
        reviews.groupBy("review_id")
        .agg(
            F.any_value(F.struct(*reviews.drop("review_id").columns)).alias("review"),
            F.count("*").alias("n_rows"),
        )
        .select("review_id", "review.*", "n_rows")
        .join(
            _flag_orphan_reviews(reviews, users, "user_id", "unknown_user"),
            "review_id",
            "left",
        )
        .join(
            _flag_orphan_reviews(
                reviews, businesses, "business_id", "unknown_business"
            ),
            "review_id",
            "left",
        )
    )
    checks = {
        REPEATED: F.col("n_rows") > 1,
        "no_user": F.isnull("user_id"),
        "unknown_user": F.col("unknown_user"),
        "no_business": F.isnull("business_id"),
        "unknown_business": F.col("unknown_business"),
        "bad_stars": rating("stars").isNull(),
        "no_text": ~has_letter("text"),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return flagged_df.select(*reviews.columns, "n_rows", problems.alias("problems"))


def audit_deliveries(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each file's records, invalid records, and valid multiline records that a line-based reader would split."""
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.count("problem").alias("n_bad"),
        F.count_if(F.isnull("problem") & F.col("record").contains("\n")).alias(
            "n_multiline"
        ),
    )
    return files.select("file_id").join(counts, "file_id", "left").fillna(0)


def reconcile_review_counts(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Compare declared and actual review counts for every user in either table."""
    declared_counts = users.groupBy("user_id").agg(
        F.lit(True).alias("listed"),
        F.max(whole_number(F.trim("review_count"))).alias("n_declared"),
    )
    actual_counts = (
        reviews.filter(F.isnotnull("user_id"))
        .groupBy("user_id", "review_id", is_above("stars").alias("positive"))
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_reviews"),
            F.count_if("positive").alias("n_positive"),
        )
    )
    joined_df = declared_counts.join(actual_counts, "user_id", "full").fillna(
        {"listed": False, "n_rows": 0, "n_reviews": 0, "n_positive": 0}
    )
    return joined_df.withColumn("n_missing", F.col("n_declared") - F.col("n_reviews"))
