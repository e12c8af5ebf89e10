"""Ingestion, validation and merging of partner file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.jobs.merges import UserTermCounts, merge_businesses, merge_reviews
from platewise.operators import quality
from platewise.sources.deliveries import (
    BUSINESS_RECORD_SCHEMA,
    REVIEW_RECORD_SCHEMA,
    business_records,
    review_records,
)
from platewise.sources.outputs import output_folder
from platewise.sources.tables import read_table, read_tables, write_with_quarantine

__all__ = [
    "load_review_files",
    "load_business_files",
    "audit_review_files",
    "validate_reviews",
    "reconcile_review_counts",
    "merge_review_files",
    "merge_business_files",
    "refresh_user_term_counts",
]


def _load_with_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write valid records as parsed fields, and quarantine invalid records as raw text."""
    pruned = records.withColumn(
        "record", F.when(F.isnotnull("problem"), F.col("record"))
    )
    return write_with_quarantine(
        pruned, f"{output_folder(records.sparkSession)}/records", "problem IS NULL"
    )


def load_review_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid records from the delivered review files."""
    accepted, _ = _load_with_quarantine(
        review_records(read_table(spark, sf_dir, "review_files"))
    )
    return accepted.select("file_id", *REVIEW_RECORD_SCHEMA.names)


def load_business_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every line of the delivered business files, with parsed fields for valid lines."""
    accepted, quarantined = _load_with_quarantine(
        business_records(read_table(spark, sf_dir, "business_files"))
    )
    lines = accepted.unionByName(quarantined)
    return lines.selectExpr(
        "file_id",
        "record_no AS line_no",
        "problem IS NULL AS good",
        *BUSINESS_RECORD_SCHEMA.names,
    )


def audit_review_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the total, malformed and multiline records in each delivered review file."""
    files = read_table(spark, sf_dir, "review_files")
    return quality.audit_deliveries(files, review_records(files))


def validate_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per review and failed check. Reviews with any failure other than duplication are quarantined."""
    flagged = quality.flag_review_problems(
        *read_tables(spark, sf_dir, "reviews", "businesses", "reviewers")
    )
    accept_condition = f"size(array_remove(problems, '{quality.REPEATED}')) = 0"
    accepted, quarantined = write_with_quarantine(
        flagged, f"{output_folder(spark)}/reviews", accept_condition
    )
    return accepted.unionByName(quarantined).select(
        "review_id", F.explode("problems").alias("problem"), "n_rows"
    )


def reconcile_review_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each user's declared review count with the actual count."""
    return quality.reconcile_review_counts(
        *read_tables(spark, sf_dir, "reviews", "reviewers")
    )


def merge_review_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all delivered review records and return the merged reviews."""
    return merge_reviews(
        *read_tables(spark, sf_dir, "reviews", "review_files"), output_folder(spark)
    )


def merge_business_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all delivered openings, closures and updates, returning one row per business."""
    return merge_businesses(
        *read_tables(spark, sf_dir, "businesses", "business_files"),
        output_folder(spark),
    )


def refresh_user_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the delivered review files and return the changed per-user word counts, with old and new values."""
    counts = UserTermCounts(spark, output_folder(spark))
    counts.start_from(read_table(spark, sf_dir, "reviews"))
    return counts.refresh(read_table(spark, sf_dir, "review_files"))
