"""Compute and report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.models.storage import single_row
from platewise.operators.ranking import assign_index

_log = logging.getLogger(__name__)


def area_under_curve(
    predictions: DataFrame, score_col: str, label_col: str = "label"
) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class is missing."""
    counts_by_score = (
        predictions.filter(F.isnotnull(label_col))
        .groupBy(score_col)
        .agg(
            F.count_if(label_col).alias("trues"),
            F.count_if(~F.col(label_col)).alias("falses"),
        )
    )
    ranked = assign_index(counts_by_score, [score_col], width="falses")
    return ranked.selectExpr(
        "try_divide(sum(trues * (idx + falses / 2)), double(sum(trues)) * sum(falses))"
    ).first()[0]


def root_mean_squared_error(
    predictions: DataFrame, prediction_col: str, label_col: str
) -> float | None:
    return predictions.select(
        F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col(label_col), 2)))
    ).first()[0]


def report(spark: SparkSession, path: str, **metrics: float | None) -> None:
    """Log the metrics and write them as a single JSON record."""
    _log.info("measures for %s: %s", path, metrics)
    single_row(spark, **metrics).write.json(path, ignoreNullFields=False)
