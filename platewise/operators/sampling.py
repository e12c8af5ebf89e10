"""Deterministic sampling that depends only on the seed and the data, not on partitioning or row order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import (
    DEFAULT_SEED,
    poisson_sample_count,
    seeded_digest,
)
from platewise.operators.ranking import top_per_group
from platewise.operators.skew import replicate_rows

DEFAULT_FRACTION = 0.1


def sample_with_replacement(
    df: DataFrame,
    key: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Emit each row a Poisson(``fraction``) number of times, numbered from 1 in ``draw``.

    The count is derived from the key, so rows with the same key are sampled identically in any table.
    """
    draws = F.sequence(F.lit(0), poisson_sample_count(key, fraction, seed))
    return df.withColumn("draw", F.explode(draws)).filter("draw > 0")


def sample_each_row(
    df: DataFrame,
    key: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample with replacement, drawing duplicate rows independently.

    Rows with the same ``key`` must be exact duplicates. ``draw`` numbers each key's draws from 1.
    """
    indexed_df = replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "_copies", "_copy"
    )
    sampled_df = sample_with_replacement(
        indexed_df.withColumn("_copy", F.concat_ws("/", key, "_copy")),
        "_copy",
        fraction,
        seed,
    )
    renumbered_df = replicate_rows(
        sampled_df.groupBy(*df.columns).agg(F.count("*").alias("_draws")),
        "_draws",
        "draw",
    )
    return renumbered_df.select(*df.columns, (F.col("draw") + 1).alias("draw"))


def sample_per_group(
    df: DataFrame, group_by: str, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``n`` rows per group without replacement, with the draw order as ``place``."""
    return top_per_group(df, group_by, [seeded_digest(key, seed), key], n)
