"""Export tables as raw CSV and text files for the file-based jobs and external tools."""

from functools import partial

from pyspark.sql import SparkSession

from platewise.operators.skew import repartition_if_small
from platewise.session import map_concurrently
from platewise.sources.files import write_csv, write_lines
from platewise.sources.filesystem import require_absent
from platewise.sources.tables import read_table

REVIEW_CSV_SCHEMA = (
    "review_id bigint, user_id string, business_id string, stars string, text string"
)

_WRITERS = {
    "reviews": lambda df, path: write_csv(
        repartition_if_small(df).drop("posted_at", "received_at"), path
    ),
    "businesses": write_csv,
    "reviewers": write_csv,
    "corpus_lines": write_lines,
    "word_list": partial(write_lines, column="word"),
}


def export_files(
    spark: SparkSession, tables: str, output: str, *table_names: str
) -> list[str]:
    """Export the named tables to subdirectories of ``output`` and return their paths."""

    def export_table(name: str) -> str:
        _WRITERS[name](read_table(spark, tables, name), f"{output}/{name}")
        return f"{output}/{name}"

    return map_concurrently(spark, export_table, table_names)


def export_tables(spark: SparkSession, tables: str, output: str) -> None:
    """Write reviews, businesses and users as CSV, and the training text and word list as text."""
    require_absent(spark, output)
    export_files(spark, tables, output, *_WRITERS)
