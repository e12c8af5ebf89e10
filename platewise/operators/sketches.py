"""Approximate text statistics using fixed-size, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import words
from platewise.operators.documents import Documents
from platewise.sources.scratch import materialize

# 2 ** 14 registers give HyperLogLog a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Sketches are pre-merged into this many groups so that no single task reads one from every other task.
_MERGE_GROUPS = 256


def estimate_vocabulary_sizes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return exact ``n_words`` and approximate ``n_distinct``, per ``id`` and overall. Omits ids with no words."""
    sketches = materialize(
        docs.select("id", F.explode(words("text")).alias("word"))
        .groupBy("id")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"),
        )
    )
    merge_exprs = (
        F.zeroifnull(F.sum("n_words")).alias("n_words"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    overall = (
        sketches.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(*merge_exprs)
        .agg(*merge_exprs)
    )
    n_distinct = F.hll_sketch_estimate("sketch").alias("n_distinct")
    return sketches.select("id", "n_words", n_distinct), overall.select(
        "n_words", n_distinct
    )


def frequent_words(docs: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return each frequent ``word`` with its approximate count ``n``.

    Includes every word that makes up at least ``min_support`` of all occurrences, and none below half of that.
    A fixed-size frequent-items sketch tracks enough words to keep its error below ``min_support / 4``,
    so the full vocabulary is never counted or shuffled.
    """
    max_tracked = math.ceil(12 / min_support)
    top_k = math.ceil(2 / min_support)
    occurrences = docs.select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
        F.explode(words("text")).alias("word"),
    )
    # Merging requires at least one sketch, so add a row with a null word in case the input is empty.
    placeholder = docs.sparkSession.sql("SELECT 0, string(NULL)")
    merged_sketch = (
        occurrences.union(placeholder)
        .groupBy("part")
        .agg(
            F.count("word").alias("total"),
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
        )
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    items = merged_sketch.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    ).dropna()
    return items.filter(
        F.col("count") >= 0.75 * min_support * F.col("total")
    ).selectExpr("item AS word", "count AS n")


def length_quantiles(docs: Documents, percentiles: Sequence[int]) -> DataFrame:
    """Return the approximate length ``n_words`` at each percentile ``pct``, with the document count ``n_profiles``.

    The 100th percentile is exact. Returns no rows if there are no documents.
    """
    lengths = docs.aggregate(F.sum(F.size(words("text"))).alias("length"))
    quantiles = F.percentile_approx(
        "length", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    summary = lengths.agg(
        F.count("*").alias("n_profiles"),
        F.max("length").alias("longest"),
        quantiles.alias("lengths"),
    )
    length_by_pct = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "lengths"
    )
    exploded = summary.select(
        "n_profiles", "longest", F.explode(length_by_pct).alias("pct", "length")
    )
    return exploded.selectExpr(
        "pct", "n_profiles", "if(pct = 100, longest, length) AS n_words"
    )
