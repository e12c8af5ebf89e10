"""Skew-aware joins from a large fact table to a dimension table with one row per key."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.operators.skew import census, hot_keys
from platewise.session import fits_broadcast, shuffle_partitions, task_slots
from platewise.sources.scratch import materialize


def store_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get its actual size, unless the optimizer's estimate already allows a broadcast."""
    return df if fits_broadcast(df) else materialize(df)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "inner",
    *,
    costly: bool = False,
    rows: str = "",
    generous: bool = False,
    n_facts: int = 0,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, which must have at most one row per join key.

    A dimension within the broadcast threshold is broadcast. Otherwise only its hot-key rows are
    broadcast, so the matching facts are not shuffled, and the remaining keys use a balanced shuffle join.
    That path scans ``facts`` more than once; set ``costly`` to materialize them first in that case.
    ``rows`` names an optional dimension column with the fact count per key, which avoids recounting.
    Set ``generous`` to detect more hot keys and shuffle only the long tail when a few thousand keys
    cover most facts, as words do. ``n_facts`` is an estimated fact count used to size partitions by
    rows, since Spark would otherwise coalesce them by compressed size.
    """
    dimension = store_unless_broadcastable(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)
    is_hot = (
        census(dimension.select(on, F.col(rows).alias("n")), on, generous).hot
        if rows
        else None
    )
    if costly and (is_hot is not None or not rows):
        facts = materialize(facts)
    if not rows:
        is_hot = hot_keys(facts, on, generous)
    spark = facts.sparkSession
    regular_facts = facts if is_hot is None else facts.filter(~is_hot)
    if (n_partitions := math.ceil(n_facts / settings.JOIN_ROWS.of(spark))) > min(
        shuffle_partitions(spark), task_slots(spark)
    ):
        regular_facts = regular_facts.repartition(n_partitions, on)
    joined = regular_facts.join(dimension, on, how)
    if is_hot is None:
        return joined
    return joined.unionByName(
        facts.filter(is_hot).join(F.broadcast(dimension.filter(is_hot)), on, how)
    )


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep rows whose join key is in ``keys``. Duplicate keys do not multiply rows, and null keys never match."""
    return join_dimension(df, keys.select(on).distinct(), on, "left_semi").select(
        df.columns
    )


def min_name_per_id(df: DataFrame, key: str, alias: str = "name") -> DataFrame:
    """Deduplicate to one name per id, keeping the minimum non-null name in byte order."""
    return df.groupBy(key).agg(F.min("name").alias(alias))


def attach_names(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``user_name`` and ``business_name``. Use ``how='left'`` to keep pairs with unmatched ids."""
    with_business_names = join_dimension(
        pairs,
        min_name_per_id(businesses, "business_id", "business_name"),
        "business_id",
        how,
        costly=True,
    )
    return with_business_names.join(
        min_name_per_id(users, "user_id", "user_name"), "user_id", how
    )
