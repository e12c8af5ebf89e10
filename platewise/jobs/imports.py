"""Ingest CSV exports from external systems into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.csv_text import BACKSLASH, parse_quoted_fields
from platewise.jobs.profiles import read_profiles
from platewise.operators.features import stack_vectors
from platewise.session import run_concurrently
from platewise.sources.files import read_lines
from platewise.sources.filesystem import require_absent
from platewise.sources.tables import write_table

USER_COLUMNS = ("user_id", "name", "review_count")
BUSINESS_COLUMNS = ("business_id", "name", "city", "is_open", "categories")


def import_profiles(
    spark: SparkSession,
    user_profiles: str,
    business_profiles: str,
    output: str,
    *,
    escape: str = BACKSLASH,
) -> DataFrame:
    """Import user and business profile CSV directories into one table of side, id and reviews.

    Defaults to Spark's CSV dialect and preserves every value. A malformed record fails the job
    instead of being truncated.
    """
    require_absent(spark, output)
    users, businesses = run_concurrently(
        spark,
        lambda: read_profiles(spark, user_profiles, "user_id", escape=escape),
        lambda: read_profiles(spark, business_profiles, "business_id", escape=escape),
    )
    return write_table(
        stack_vectors(
            users.toDF("id", "reviews"), businesses.toDF("id", "reviews")
        ).fillna(""),
        output,
    )


def _read_export_lines(
    spark: SparkSession, path: str, columns: tuple[str, ...], escape: str
) -> DataFrame:
    """Read each non-header ``line`` with its ``fields``, which is null unless it is a complete record of ``columns``."""
    lines = read_lines(spark, path)
    headers = [",".join(columns), ",".join(f'"{name}"' for name in columns)]
    if lines.filter(F.col("line").isin(headers)).isEmpty() and not lines.isEmpty():
        raise ValueError(f"{path} lacks the header {headers[0]}")
    # Explode a one-element array so downstream filters do not re-evaluate the regex for each reference.
    fields = F.explode(F.array(parse_quoted_fields("line", escape)))
    parsed = lines.filter(~F.col("line").isin(headers)).withColumn("fields", fields)
    return parsed.withColumn(
        "fields", F.when(F.size("fields") == len(columns), F.col("fields"))
    )


def load_name_directory(
    spark: SparkSession,
    users: str,
    businesses: str,
    output: str,
    *,
    escape: str = BACKSLASH,
) -> DataFrame:
    """Build a lookup table of user and business names from large exports, read line by line in parallel.

    The exports must quote every value, which distinguishes complete records from fragments of
    multiline records. Fragments and other malformed lines go to ``quarantine``. ``directory`` holds
    the minimum name and the number of complete records per side and id.
    """
    require_absent(spark, output)
    lines = stack_vectors(
        _read_export_lines(spark, users, USER_COLUMNS, escape),
        _read_export_lines(spark, businesses, BUSINESS_COLUMNS, escape),
    )
    records = lines.selectExpr("side", "fields[0] AS id", "fields[1] AS name").dropna(
        subset="id"
    )
    name_lookup = records.groupBy("side", "id").agg(
        F.min("name").alias("name"), F.count("*").alias("n_records")
    )
    return run_concurrently(
        spark,
        lambda: write_table(name_lookup, f"{output}/directory"),
        lambda: write_table(
            lines.filter("fields IS NULL").drop("fields"), f"{output}/quarantine"
        ),
    )[0]
