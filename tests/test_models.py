"""Tests for the ML models on small synthetic inputs with known results."""

import json
import math
import random

import numpy as np
import pytest
from platewise.models import metrics
from platewise.models.clusters import cluster_vectors
from platewise.models.naive_bayes import NaiveBayes
from platewise.operators.similarity import cross_cosine, top_matches
from platewise.sources.filesystem import exists
from tests.comparing import read_output_lines, rows, table
from tests.made_up import write_tables

ENTRIES_SCHEMA = "id string, term string, weight double"


def entries(spark, **texts: str):
    return table(
        spark,
        ENTRIES_SCHEMA,
        *((key, term, 1.0) for key, text in texts.items() for term in text.split())
    )


def test_area_under_curve_counts_ties_as_half(huge, tmp_path):
    scored_df = table(
        huge,
        "score int, label boolean",
        (1, False),
        (2, False),
        (2, True),
        (3, True),
        (0, None),
    )
    auc_metrics = {
        "both": metrics.area_under_curve(scored_df, "score"),
        "one": metrics.area_under_curve(scored_df.filter("label"), "score"),
    }
    metrics.report(huge, str(tmp_path / "report"), **auc_metrics)
    assert [json.loads(line) for line in read_output_lines(tmp_path / "report")] == [
        {"both": 0.875, "one": None}
    ]


def test_reloaded_naive_bayes_matches_hand_computed_log_odds(spark, tmp_path):
    train_df = table(
        spark,
        "id int, text string, label boolean",
        (1, "good", True),
        (1, "good", True),
        (2, "bad", False),
        (3, None, False),
    )
    NaiveBayes.fit(train_df).save(str(tmp_path / "model"))
    test_df = table(spark, "id int, text string", (1, "GOOD unheard"), (2, None))
    log_odds = rows(NaiveBayes.load(spark, str(tmp_path / "model")).log_odds(test_df))
    assert dict(log_odds) == pytest.approx(
        {1: math.log(2 / 3 * (3 / 4) / (1 / 3)), 2: math.log(2 / 3)}
    )


def test_cluster_count_is_capped_by_distinct_vector_directions(spark):
    clustering = cluster_vectors(
        entries(spark, a="x", b="x", c="y z", d="y z", e="w"), k=10
    )
    assert rows(clustering.members, "id", "cluster_id") == list(zip("abcde", "aacce"))
    assert rows(clustering.centres, "cluster_id", "term") == list(zip("acce", "xyzw"))


def test_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr("platewise.models.clusters._HASHED_SLOTS", 1)
    clustering = cluster_vectors(entries(spark, a="x", b="x", c="x", d="y", e="z"), k=3)
    assert rows(clustering.members, "id", "cluster_id") == list(zip("abcde", "aaade"))
