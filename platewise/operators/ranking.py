"""Top-k selection and consecutive indexing that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.hashing import assign_block, seeded_digest
from platewise.functions.numbers import quantize_score, whole_number
from platewise.session import shuffle_partitions
from platewise.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows with their 1-based rank as ``place``. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(rank.alias("place"), *df.columns)


def top_users(users: DataFrame, k: int = 10, order: str = "numeric") -> DataFrame:
    """Return the top ``k`` rows by ``review_count``, compared as numbers or, if ``'lexical'``, as strings."""
    if order not in ("numeric", "lexical"):
        raise ValueError(f"order must be 'numeric' or 'lexical', not {order!r}")
    user_counts = users.select("user_id", "name", "review_count")
    if order == "numeric":
        user_counts = user_counts.withColumn(
            "review_count", whole_number(F.trim("review_count"))
        )
    return top_k(
        user_counts,
        [
            F.desc_nulls_last("review_count"),
            F.asc_nulls_last("user_id"),
            F.asc_nulls_last("name"),
        ],
        k,
    )


def take_keys(
    keys: DataFrame, key: str, n: int = 10, seed: int | None = None
) -> DataFrame:
    """Return the ``n`` lowest keys, or a reproducible random sample of ``n`` keys if ``seed`` is set."""
    return top_k(keys, [key] if seed is None else [seeded_digest(key, seed), key], n)


def top_per_group(
    df: DataFrame, group_by: str | list[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based rank as ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group to ``k`` rows per task
    before the shuffle, which avoids skew from hot groups. For larger ``k``, a salted top-k pass runs first.
    """
    spark, group_by = df.sparkSession, (
        [group_by] if isinstance(group_by, str) else group_by
    )

    def rank_and_limit(input_df: DataFrame, *salt: Column) -> DataFrame:
        ranked_df = input_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_by, *salt).orderBy(*order)),
        )
        return ranked_df.filter(F.col("place") <= k)

    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, assign_block(F.struct(*df.columns), shuffle_partitions(spark))
        )
    return rank_and_limit(df).withColumn("place", F.col("place").cast("bigint"))


def top_scores_per_group(
    df: DataFrame, group_by: str, score_col: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the ``k`` highest-scoring rows of each group, breaking ties by ascending ``tie_breaker``."""
    return top_per_group(
        df, group_by, [quantize_score(score_col).desc(), tie_breaker], k
    )


def best_match(
    scores: DataFrame, min_id: int | str | None = None, max_id: int | str | None = None
) -> DataFrame:
    """For each ``left_id``, return the ``right_id`` in ``[min_id, max_id]`` with the highest positive ``score``."""
    candidates = scores.filter("score > 0")
    if min_id is not None:
        candidates = candidates.filter(F.col("right_id") >= min_id)
    if max_id is not None:
        candidates = candidates.filter(F.col("right_id") <= max_id)
    return top_scores_per_group(candidates, "left_id", "score", "right_id", 1).drop(
        "place"
    )


def assign_index(
    df: DataFrame,
    order: Order,
    *,
    within: Sequence[str] = (),
    width: str | None = None,
    offset: int = 0,
) -> DataFrame:
    """Add a consecutive index ``idx`` starting at ``offset``, restarting for each non-null ``within`` group.

    The ``width`` column sets how many index values a row occupies. Rows are range-partitioned by ``order``;
    each partition is indexed independently and offset by the total size of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    row_width = F.col(width) if width else F.lit(1)
    partition_cols = [*within, "_range"]
    cumulative_size = F.sum("_size").over(Window.partitionBy(*within).orderBy("_range"))
    partition_offsets = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum(row_width).alias("_size"))
        .select(
            *partition_cols, (cumulative_size - F.col("_size") + offset).alias("_shift")
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    idx = F.col("_shift") + F.sum(row_width).over(running_window) - row_width
    return partitioned_df.join(partition_offsets, partition_cols).select(
        *df.columns, idx.alias("idx")
    )
