"""A binary multinomial naive Bayes text classifier with Laplace (add-one) smoothing.

Training is a single counting pass. The model is a DataFrame, so it can use the full vocabulary.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import words
from platewise.models.storage import StoredModel
from platewise.operators.joins import join_dimension, store_unless_broadcastable
from platewise.operators.text import contrast_words
from platewise.session import fits_broadcast
from platewise.sources.scratch import materialize


@dataclass(frozen=True)
class NaiveBayes(StoredModel):
    """A fitted model: the log-likelihood ratio (``evidence``) of each ``word``, and the prior log-odds."""

    words: DataFrame
    prior: float

    @classmethod
    def fit(cls, docs: DataFrame) -> "NaiveBayes":
        """Fit on ``id``, ``text`` and a boolean ``label``. Rows with the same id form one document."""
        log_ratios = contrast_words(docs, F.col("label")).select(
            "word", F.log("lift").alias("evidence")
        )
        n_positive, n_negative = (
            docs.select("id", "label")
            .distinct()
            .selectExpr("count_if(label)", "count_if(NOT label)")
            .first()
        )
        return cls(log_ratios, math.log((n_positive + 1) / (n_negative + 1)))

    def log_odds(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its predicted ``log_odds``, grouping by all other columns."""
        group_cols = docs.drop("text").columns
        word_weights = store_unless_broadcastable(self.words)
        occurrences = docs.select(
            *group_cols,
            F.explode_outer(words("text")).alias("word"),
            F.lit(1).alias("_n")
        )
        if not fits_broadcast(word_weights):
            # The join shuffles its input and scans it more than once, so pre-aggregate and materialize it.
            occurrences = materialize(
                occurrences.groupBy(*group_cols, "word").agg(F.count("*").alias("_n"))
            )
        evidence = F.zeroifnull(F.sum(F.col("_n") * F.col("evidence")))
        return (
            join_dimension(occurrences, word_weights, "word", "left")
            .groupBy(*group_cols)
            .agg((evidence + self.prior).alias("log_odds"))
        )


def tempered_probability(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability, preserving their order.

    The independence assumption makes the model overconfident on long texts, so large log-odds are damped first.
    """
    return 1 / (1 + F.exp(-F.asinh(log_odds)))
