"""Deterministic hashes used in place of random numbers, so task retries produce the same results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_FEATURES = 2**20

_HASH_RANGE = 2**32
_MAX_RATE = 100


def seeded_digest(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return the hex MD5 of ``seed:key``. Sorting by it gives a reproducible pseudorandom order."""
    return F.md5(F.concat_ws(":", F.lit(seed), key))


def poisson_cutoffs(rate: float) -> list[int]:
    """Return the Poisson CDF as 32-bit hash thresholds at which the count increases to 1, 2, 3 and so on."""
    if not 0 <= rate <= _MAX_RATE:
        raise ValueError(
            f"the sampling rate must lie between 0 and {_MAX_RATE}, not {rate}"
        )
    cutoffs = []
    pmf = cdf = math.exp(-rate)
    while (cutoff := math.ceil(cdf * _HASH_RANGE)) < _HASH_RANGE:
        cutoffs.append(cutoff)
        pmf *= rate / len(cutoffs)
        cdf += pmf
    return cutoffs


def poisson_sample_count(
    key: Column | str, rate: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return how many times the key is drawn when sampling with replacement at ``rate``."""
    hash_prefix = F.substring(seeded_digest(key, seed), 1, 8)
    cutoffs = poisson_cutoffs(rate)
    count_expr = F.when(F.lit(False), 0)
    for count, cutoff in enumerate(cutoffs):
        count_expr = count_expr.when(hash_prefix < f"{cutoff:08x}", count)
    return count_expr.otherwise(len(cutoffs))


def feature_bucket(
    term: Column | str, num_features: Column | int = DEFAULT_FEATURES
) -> Column:
    """Return a term's Murmur3 bucket, matching ``org.apache.spark.mllib.feature.HashingTF``."""
    return F.pmod(F.hash(term), F.lit(num_features)).cast("bigint")


def assign_block(key: Column | str, num_blocks: Column | int) -> Column:
    """Hash-partition keys evenly into block ids in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))
