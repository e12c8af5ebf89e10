"""Word count and top-user reports over the raw files."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.csv_text import DOUBLED_QUOTES
from platewise.operators import ranking, text
from platewise.sources.files import (
    read_validated_csv,
    read_lines,
    write_counts_text,
    write_csv,
)
from platewise.sources.filesystem import require_absent
from platewise.sources.scratch import materialize


def word_count(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    files: int = 1,
    keep_empty: bool = False,
) -> None:
    """Count the words in text files and write (word,count) lines."""
    require_absent(spark, output)
    write_counts_text(
        text.word_count(read_lines(spark, lines), keep_empty=keep_empty), output, files
    )


def top_users(
    spark: SparkSession,
    users: str,
    output: str,
    *,
    k: int = 10,
    order: str = "numeric",
    escape: str = DOUBLED_QUOTES,
    line_per_record: bool = False,
) -> DataFrame:
    """Write the users with the highest declared review count as CSV, in descending order."""
    require_absent(spark, output)
    users_df = read_validated_csv(
        spark, users, escape=escape, line_per_record=line_per_record
    )
    top_users_df = materialize(ranking.top_users(users_df, k, order))
    write_csv(
        top_users_df.coalesce(1).sortWithinPartitions("place").drop("place"), output
    )
    return top_users_df
