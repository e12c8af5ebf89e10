"""Distinguish words from random letters with a character bigram model fitted on a corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.expressions import let

_ALPHABET_SIZE = 26

# Fraction of bigrams assumed to be random, so that one typo does not outweigh the rest of a word.
_NOISE = 0.1

# Random strings have expected odds of 1, so at most one in this many reaches the threshold, for any corpus.
_WORD_ODDS_THRESHOLD = 100


def _letter_bigrams(upper_word: Column) -> Column:
    """Return the alphabetical index of each bigram in an uppercase string."""

    def to_bigram_ids(codes: Column) -> Column:
        left_codes, right_codes = (
            F.slice(codes, start, F.size(codes) - 1) for start in (1, 2)
        )
        return F.zip_with(
            left_codes, right_codes, lambda left, right: left * _ALPHABET_SIZE + right
        )

    return let(
        F.transform(F.split(upper_word, ""), lambda letter: F.ascii(letter) - ord("A")),
        to_bigram_ids,
    )


def fit_bigram_log_odds(word_counts: DataFrame) -> list[float]:
    """Compute each bigram's log ratio of P(second letter | first letter) in words to the uniform probability.

    ``word_counts`` has an uppercase ``word`` and its ``count``. Only one sum per bigram is collected to the driver.
    """
    bigrams = word_counts.select(
        F.explode_outer(_letter_bigrams(F.col("word"))).alias("pair"), "count"
    )
    counts = dict(bigrams.groupBy("pair").sum("count").collect())
    log_odds = []
    for left in range(_ALPHABET_SIZE):
        smoothed_counts = [
            counts.get(left * _ALPHABET_SIZE + right, 0) + 1
            for right in range(_ALPHABET_SIZE)
        ]
        log_odds += [
            math.log(_NOISE + (1 - _NOISE) * _ALPHABET_SIZE * n / sum(smoothed_counts))
            for n in smoothed_counts
        ]
    return log_odds


def is_word_like(upper_word: Column, log_odds: Sequence[float]) -> Column:
    """Check whether an uppercase string is much more likely to be a word than random letters."""
    lookup = F.expr(f"array({', '.join(f'{value}D' for value in log_odds)})")
    return F.aggregate(
        _letter_bigrams(upper_word),
        F.lit(0.0),
        lambda acc, bigram: acc + lookup[bigram],
    ) >= math.log(_WORD_ODDS_THRESHOLD)
