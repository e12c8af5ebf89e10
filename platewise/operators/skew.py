"""Utilities for mitigating data skew caused by hot keys or high fan-out rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.session import estimated_bytes, shuffle_partitions, task_slots

MAX_HOT_KEYS = 20_000

_SMALLEST_SPLIT_BYTES = 4 * 2**20


class KeyStats(NamedTuple):
    """A table's distinct key count and a predicate matching its hot keys (None if there are none)."""

    n_keys: int
    hot: Column | None


def census(key_counts: DataFrame, key: str, ignore_share: bool = False) -> KeyStats:
    """Find the hot keys that would fill over half a shuffle partition, given each key's row count ``n``.

    There are at most ``MAX_HOT_KEYS`` hot keys, regardless of table size. The predicate applies to any
    table with the same key column, and null counts as a key. With ``ignore_share``, select up to that
    many of the largest keys above ``HOT_KEY_ROWS``, however small their share of the rows.
    """
    spark = key_counts.sparkSession
    hash_expr = f"xxhash64(cast(`{key}` AS string))"
    max_keys = (
        MAX_HOT_KEYS
        if ignore_share
        else min(2 * shuffle_partitions(spark), MAX_HOT_KEYS)
    )
    row_threshold = settings.HOT_KEY_ROWS.of(spark)
    # A rollup returns the totals and the largest keys together, so the key counts are computed only once.
    hashed = key_counts.selectExpr(
        f"if(n > {row_threshold}, {hash_expr}, NULL) AS large", "n"
    )
    totals = hashed.rollup("large").agg(
        F.count("*").alias("keys"), F.sum("n").alias("rows")
    )
    top_rows = totals.orderBy(F.desc("rows"), F.desc("keys")).take(max_keys + 2)
    _, n_keys, n_rows = top_rows[0] if top_rows else (None, 0, 0)
    hot_hashes = [
        f"{h}L"
        for h, _, n in top_rows
        if h is not None and (ignore_share or n > n_rows // max_keys)
    ]
    return KeyStats(
        n_keys,
        (
            F.expr(f"{hash_expr} IN ({', '.join(hot_hashes[:max_keys])})")
            if hot_hashes
            else None
        ),
    )


def hot_keys(df: DataFrame, key: str, ignore_share: bool = False) -> Column | None:
    """Return the hot-key predicate for ``df`` (see ``census``), reading only its key column."""
    return census(df.groupBy(key).agg(F.count("*").alias("n")), key, ignore_share).hot


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every task slot a split. Return larger inputs unchanged."""
    n_slots = task_slots(df.sparkSession)
    return (
        df.repartition(n_slots)
        if estimated_bytes(df) < n_slots * _SMALLEST_SPLIT_BYTES
        else df
    )


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    High fan-out rows are first split into chunks that are distributed across tasks.
    """
    spark = df.sparkSession
    chunk_size = settings.FAN_OUT_ROWS.of(spark)
    last_index = F.col(count_col).cast("bigint") - 1
    low_fan_out = df.filter(last_index.between(0, chunk_size - 1)).withColumn(
        "_first", F.lit(0).cast("bigint")
    )
    high_fan_out = (
        df.filter(last_index >= chunk_size)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
        )
        .repartition(shuffle_partitions(spark), "_first")
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (chunk_size - 1), last_index)
    )
    return (
        low_fan_out.unionByName(high_fan_out)
        .withColumn(index_col, F.explode(indices))
        .drop("_first")
    )
