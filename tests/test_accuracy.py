"""Accuracy tests for queries with no single correct result, using brute-force results or held-out reviews."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from platewise.plans import sql_parts as sql
from platewise.plans.vectors_sql import TFIDF_WEIGHTS_SQL
from tests.comparing import run_sql

PAIR_KEY = ["user_id", "business_id"]
REVIEWS = f"""
SELECT DISTINCT review_id, user_id, business_id, posted_at < '2024-01-01' AS early, {sql.words("text")} AS word,
       CASE WHEN {sql.STARS} BETWEEN 1 AND 5 THEN {sql.STARS} END AS rating FROM reviews"""


def parametrize_query(name: str, *tables: str):
    return pytest.mark.parametrize(
        "tables, name", [(dataset, name) for dataset in tables or ("sample", "odd")]
    )


@pytest.fixture
def result(runs, tables, name) -> pd.DataFrame:
    return runs.result(tables, name).to_pandas()


@pytest.fixture
def ask(runs, tables):
    return lambda *parts: run_sql(
        runs.folders[tables], sql.build_query(*parts) if parts[1:] else parts[0]
    ).to_pandas()


@pytest.fixture
def unit_matrix(ask):
    def build_matrix(side: str) -> pd.DataFrame:
        weights_df = ask(TFIDF_WEIGHTS_SQL)
        return (
            weights_df[weights_df.side == side]
            .pivot(index="id", columns="word", values="unit_weight")
            .fillna(0)
        )

    return build_matrix


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def naive_bayes(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.Series:
    """Return the log-odds of each test row, excluding the prior. The ``word`` column must hold lists of words."""
    counts = (
        train_df.explode("word").groupby(["word", "label"]).size().unstack(fill_value=0)
        + 1
    )
    likelihoods = counts / counts.sum()
    return (
        test_df.word.explode()
        .map(np.log(likelihoods[True] / likelihoods[False]))
        .groupby(level=0)
        .sum()
    )


def assert_lists_of_unvisited_restaurants(
    recommendations_df: pd.DataFrame, ask
) -> None:
    assert recommendations_df.merge(
        ask("SELECT DISTINCT user_id, business_id FROM reviews")
    ).empty
    assert set(recommendations_df.business_id) <= set(
        ask(f"SELECT business_id FROM reviews WHERE {sql.IS_RESTAURANT}").business_id
    )
    assert not recommendations_df.duplicated(PAIR_KEY).any()
    by_user = recommendations_df.sort_values("place").groupby("user_id")
    assert (by_user.place.agg(tuple) == (1, 2, 3, 4, 5)).all()
    assert (by_user.score.diff().dropna() <= 1e-9).all()


@parametrize_query("approx_best_match")
def test_approx_match_is_near_optimal_for_ninety_percent_of_users(result, ask):
    exact_df = ask(
        sql.VECTORS,
        sql.SCORES,
        "SELECT *, max(score) OVER (PARTITION BY user_id) AS best FROM scores",
    )
    joined_df = result.merge(exact_df, on=PAIR_KEY)
    assert result.user_id.is_unique and len(joined_df) == len(result)
    np.testing.assert_allclose(joined_df.score_x, joined_df.score_y)
    assert (
        joined_df.score_x >= 0.9 * joined_df.best
    ).sum() >= 0.9 * exact_df.user_id.nunique()


@parametrize_query("approx_vocabulary_size")
def test_vocabulary_sizes_are_within_five_percent(result, ask):
    exact_df = ask(
        f"""SELECT coalesce(business_id, '') AS business_id, count(*) AS n_words, count(DISTINCT word) AS exact
        FROM (SELECT business_id, unnest({sql.words("text")}) AS word FROM reviews WHERE business_id IS NOT NULL)
        GROUP BY ROLLUP (business_id)"""
    )
    joined_df = result.merge(exact_df)
    assert len(joined_df) == len(result) == len(exact_df)
    assert ((joined_df.scope == "all") == (joined_df.business_id == "")).all()
    np.testing.assert_allclose(joined_df.n_distinct, joined_df.exact, rtol=0.05)


@parametrize_query("approx_frequent_words")
def test_includes_all_frequent_words_and_excludes_rare_words(result, ask):
    exact_df = ask(
        sql.REVIEW_VOCABULARY,
        f"SELECT word, n AS exact, word IN {sql.STOP_WORDS} AS listed FROM vocabulary",
    )
    total = exact_df.exact.sum()
    joined_df = result.merge(exact_df)
    assert len(joined_df) == len(result)
    assert set(exact_df[exact_df.exact >= 0.001 * total].word) <= set(result.word)
    assert (joined_df.exact >= 0.0005 * total).all()
    assert ((joined_df.n - joined_df.exact).abs() <= 0.0005 * total).all()


@parametrize_query("approx_profile_size_quantiles")
def test_size_quantiles_are_within_rank_tolerance(result, ask):
    exact_df = ask(
        sql.DOCUMENTS,
        f"SELECT side, sum(len({sql.words('text')}))::BIGINT AS n FROM docs GROUP BY side, id",
    )
    assert sorted(result.pct) == sorted([50, 75, 90, 99, 100] * 2)
    for row in result.itertuples():
        sizes = exact_df[exact_df.side == row.side].n
        target_rank = len(sizes) * row.pct / 100
        tolerance = 0.001 * len(sizes) + 1
        assert row.n_profiles == len(sizes) and row.n_words in set(sizes)
        assert (
            (sizes < row.n_words).sum() + 1 - tolerance
            <= target_rank
            <= (sizes <= row.n_words).sum() + tolerance
        )
        assert row.pct < 100 or row.n_words == sizes.max()
