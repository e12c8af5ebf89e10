"""Schemas and I/O for the review site's Parquet tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_DELIVERY_SCHEMA = "file_id bigint, received_at timestamp_ntz, content string"

SCHEMAS = {
    "reviews": (
        "review_id bigint, user_id string, business_id string, stars string, text string, "
        "posted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "businesses": "business_id string, name string, city string, is_open string, categories string",
    "reviewers": "user_id string, name string, review_count string",
    "review_files": _DELIVERY_SCHEMA,
    "business_files": _DELIVERY_SCHEMA,
    "corpus_lines": "line_id bigint, line string",
    "word_list": "word string",
    "stop_words": "word string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 2**40
) -> DataFrame:
    """Stream a table's files as they arrive, reading at most ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A streaming source path must be a folder or a glob, and a glob also matches a single-file table.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a path that must not exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(
    df: DataFrame, path: str, accept_condition: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows to the ``status=accepted`` and ``status=quarantined`` partitions of ``path`` in one pass.

    ``accept_condition`` is a SQL predicate. Returns the accepted and quarantined rows, in that order.
    """
    with_status = df.selectExpr(
        "*", f"if({accept_condition}, 'accepted', 'quarantined') AS status"
    )
    with_status.write.partitionBy("status").parquet(path)
    stored = df.sparkSession.read.schema(with_status.schema).parquet(path)
    return stored.filter("status = 'accepted'").drop("status"), stored.filter(
        "status = 'quarantined'"
    ).drop("status")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run one SQL statement."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
