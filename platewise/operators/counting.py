"""Counts per key and per word. Map-side partial aggregation keeps hot keys from causing skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Count rows per key, excluding null keys."""
    return df.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias(alias))


def keys_with_count(df: DataFrame, key: str, n: int = 100) -> DataFrame:
    """Return the keys with exactly ``n`` rows."""
    return count_by_key(df, key).filter(F.col("n") == n)


def keys_with_min_count(df: DataFrame, key: str, n: int = 1000) -> DataFrame:
    """Return the keys with at least ``n`` rows, with their row count in column ``n``."""
    return count_by_key(df, key).filter(F.col("n") >= n)


def count_tokens(df: DataFrame, tokens: Column | str) -> DataFrame:
    """Count the occurrences of each distinct element of an array column, returning ``word`` and ``n``."""
    return (
        df.select(F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def size_coverage(key_counts: DataFrame) -> DataFrame:
    """For each distinct count ``n``, return how many keys and rows a minimum-count threshold of ``n`` would keep.

    The unpartitioned window covers only distinct counts, and ``r`` rows yield fewer than ``sqrt(2 r)`` of those.
    """
    histogram = key_counts.groupBy(F.col("n").alias("size")).agg(
        F.count("*").alias("n_exact")
    )
    size_desc_window = Window.orderBy(F.desc("size"))
    return histogram.withColumns(
        {
            "n_at_least": F.sum("n_exact").over(size_desc_window),
            "rows_at_least": F.sum(F.col("size") * F.col("n_exact")).over(
                size_desc_window
            ),
        }
    )
