"""Helpers for reading corpus tables, stored as ``<directory>/<name>.parquet``, and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.skew import repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, directory, "documents"))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
