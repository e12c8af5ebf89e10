"""Parsers for partner-delivered CSV files, stored one per row as ``file_id``, ``received_at`` and ``content``.

Each file is parsed independently, so a malformed file cannot corrupt the others. Parsed rows keep their
raw ``record`` and report any parse error in ``problem``, which is null for a valid record.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platewise.functions import csv_text
from platewise.functions.numbers import whole_number


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


REVIEW_RECORD_SCHEMA = _string_schema(
    "review_id", "user_id", "business_id", "stars", "text", "posted_at"
)
BUSINESS_RECORD_SCHEMA = _string_schema(
    "business_id", "name", "city", "is_open", "categories"
)


def read_delivery_folder(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read each file in a folder as a delivery, keyed by path hash and timestamped by modification time."""
    files = (spark.readStream if streaming else spark.read).text(path, wholetext=True)
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("received_at"),
        F.col("value").alias("content"),
    )


def _parse(
    records: DataFrame, schema: StructType, parse_id: Callable[[Column], Column]
) -> DataFrame:
    """Add the ``problem`` column and the schema's columns, which are null for invalid records."""
    values = [
        csv_text.unquote_field(F.get("fields", position))
        for position in range(len(schema))
    ]
    values[0] = parse_id(values[0])
    problem = (
        F.when(F.isnull("fields"), "broken_quotes")
        .when(F.size("fields") != len(schema), "wrong_field_count")
        .when(values[0].isNull(), "unusable_id")
    )
    # Exploding a one-element array prevents downstream filters from re-evaluating the regex for each reference.
    split = records.withColumn("fields", F.explode(F.array(csv_text.fields("record"))))
    parsed = {
        name: F.when(F.isnull("problem"), value)
        for name, value in zip(schema.names, values)
    }
    return split.withColumn("problem", problem).withColumns(parsed).drop("fields")


def review_records(files: DataFrame) -> DataFrame:
    """Return one row per record after the header, numbered by ``record_no``. Quoted fields may span lines."""
    records = files.select(
        "file_id",
        "received_at",
        F.posexplode(csv_text.split_records("content")).alias("pos", "raw"),
    )
    body = records.filter("pos > 0").select(
        "file_id",
        "received_at",
        F.col("pos").cast("bigint").alias("record_no"),
        csv_text.strip_line_ending("raw").alias("record"),
    )
    return _parse(body, REVIEW_RECORD_SCHEMA, whole_number)


def business_records(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with its line number as ``record_no``."""
    lines = files.select(
        "file_id",
        "received_at",
        F.posexplode(csv_text.split_lines("content")).alias("pos", "record"),
    )
    body = lines.filter("pos > 0 AND record != ''").select(
        "file_id",
        "received_at",
        (F.col("pos").cast("bigint") + 1).alias("record_no"),
        "record",
    )
    return _parse(body, BUSINESS_RECORD_SCHEMA, lambda business_id: business_id)
