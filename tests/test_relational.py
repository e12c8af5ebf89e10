"""Tests for joins, indexing, sampling and aggregation, including on skewed keys."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewise import settings
from platewise.operators import profiles
from platewise.operators.counting import keys_with_count, keys_with_min_count
from platewise.operators.filters import filter_positive, open_restaurant_ids
from platewise.operators.joins import attach_names, semi_join, join_dimension
from platewise.operators.ranking import (
    assign_index,
    best_match,
    take_keys,
    top_per_group,
    top_users,
)
from platewise.operators.sampling import sample_each_row, sample_with_replacement
from platewise.operators.skew import replicate_rows, hot_keys
from tests.comparing import physical_plan, rows, table


@pytest.fixture
def reviews(spark):
    return table(
        spark,
        "review_id bigint, user_id string, business_id string, stars string, text string",
        (1, "u1", "b1", "5", "Great tacos"),
        (2, "u1", "b2", "4.0", "Good salsa"),
        (3, "u1", "b1", "3", "Just fine"),
        (4, "u2", "b1", "4", "Nice"),
        (5, "u2", "b3", "5", None),
        (6, "u2", "b5", "5", "Fresh pasta"),
        (7, "u3", "b2", "abc", "Bad row"),
        (8, "u3", "b4", None, "No rating"),
    )


@pytest.fixture
def businesses(spark):
    return table(
        spark,
        "business_id string, name string, is_open string, categories string",
        ("b1", "Taco Town", "1", "Mexican;Restaurants"),
        ("b1", "Taco Village", "1", "Restaurants"),
        ("b2", "Shut Diner", "0", "Restaurants"),
        ("b3", "Small Cafe", "1", "restaurants"),
        ("b4", "Blank", "1", None),
        ("b5", "Pots and Pans", "1", "Restaurant Supplies"),
    )


def max_partition_size(df) -> int:
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def test_filters_and_thresholds(reviews, businesses):
    positive = filter_positive(reviews)
    assert rows(positive, "review_id") == [(1,), (2,), (4,), (5,), (6,)]
    assert rows(keys_with_count(positive, "user_id", 2)) == [("u1", 2)]
    assert rows(keys_with_min_count(positive, "user_id", 2)) == [("u1", 2), ("u2", 3)]
    assert rows(open_restaurant_ids(businesses)) == [("b1",), ("b5",)]
    assert semi_join(reviews, businesses, "business_id").count() == 8


def test_user_and_business_profiles(reviews, businesses):
    assert rows(profiles.user_profiles(reviews, 2)) == [
        ("u1", 2, "Great tacos Good salsa")
    ]
    assert rows(profiles.user_profiles(reviews, 2, at_least=True))[1] == (
        "u2",
        3,
        "Nice Fresh pasta",
    )
    assert rows(profiles.business_profiles(businesses, reviews, 3, None)) == [
        ("b1", 3, "Great tacos Just fine Nice")
    ]


def test_attach_names_deduplicates_and_drops_unmatched_ids_unless_left_join(
    spark, businesses
):
    pairs = table(
        spark,
        "user_id string, business_id string",
        ("u1", "b1"),
        ("u2", "b1"),
        ("u1", "b9"),
    )
    users = table(
        spark, "user_id string, name string", ("u1", "Zed"), ("u1", "Ada"), ("u1", None)
    )
    assert rows(
        attach_names(pairs, users, businesses), "user_name", "business_name"
    ) == [("Ada", "Taco Town")]
    assert attach_names(pairs, users, businesses, "left").count() == 3


@pytest.mark.parametrize(
    "order, expected", [("numeric", "23154"), ("lexical", "31524")]
)
def test_top_users(spark, order, expected):
    counts = ["99", "1000", "998", None, "9"]
    users = table(
        spark,
        "user_id string, name string, review_count string",
        *zip("12345", "abcde", counts),
    )
    assert (
        "".join(
            user for _, user in rows(top_users(users, order=order), "place", "user_id")
        )
        == expected
    )


def test_take_keys_returns_lowest_keys_unless_seeded(spark):
    keys = spark.range(100)
    assert rows(take_keys(keys, "id", 2)) == [(1, 0), (2, 1)]
    assert rows(take_keys(keys, "id", 5, 1)) == rows(
        take_keys(keys.repartition(7), "id", 5, 1)
    )
    assert rows(take_keys(keys, "id", 5, 1)) != rows(take_keys(keys, "id", 5, 2))


def test_best_match_respects_id_range_and_ignores_floating_point_noise(spark):
    scores = table(
        spark,
        "left_id int, right_id int, score double",
        (0, 1, 0.9),
        (0, 11, 0.5 + 1e-13),
        (0, 10, 0.5),
        (0, 12, 0.7),
        (1, 10, 0.0),
    )
    assert rows(best_match(scores, 10, 11)) == [(0, 10, 0.5)]


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = physical_plan(
        top_per_group(
            spark.range(10**6).withColumn("key", F.col("id") % 3), "key", ["id"], 1000
        )
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join_without_partition_skew(huge, how):
    huge.conf.set("spark.sql.shuffle.partitions", 12)
    facts = huge.range(3000, numPartitions=12).selectExpr(
        "id AS row", "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    )
    dimension = huge.range(0, 3000, 2).selectExpr("int(id) AS key", "-id AS value")
    joined = join_dimension(facts, dimension, "key", how)
    assert rows(joined) == rows(facts.join(dimension, "key", how))
    assert max_partition_size(joined) < 300


def test_uniform_distribution_has_no_hot_keys(huge):
    assert hot_keys(huge.range(1000).selectExpr("id % 50 AS key"), "key") is None


def test_replicate_rows_spreads_large_fan_out_across_partitions(huge):
    replicas = replicate_rows(
        table(huge, "key string, times int", ("none", 0), ("few", 2), ("many", 601)),
        "times",
        "at",
    )
    assert rows(replicas, "key", "at") == [
        ("few", 0),
        ("few", 1),
        *(("many", i) for i in range(601)),
    ]
    assert max_partition_size(replicas) < 300


def test_assign_index_is_contiguous_across_range_partitions(huge):
    shuffled = huge.range(500).selectExpr(
        "id * 37 % 500 AS key", "key div 400 AS part", "2 AS width"
    )
    assert rows(assign_index(shuffled, ["key"], offset=10), "key", "idx") == [
        (key, key + 10) for key in range(500)
    ]
    indexed = assign_index(shuffled, ["key"], within=["part"], width="width")
    assert rows(indexed, "key", "idx") == [(key, key % 400 * 2) for key in range(500)]


@pytest.mark.parametrize("sample", [sample_with_replacement, sample_each_row])
def test_sample_has_expected_size_and_is_independent_of_partitioning(spark, sample):
    population = spark.range(20_000)
    sampled = rows(sample(population, "id"))
    assert abs(len(sampled) - 2000) < 6 * 2000**0.5
    assert any(draw == 2 for _, draw in sampled)
    assert sampled == rows(sample(population.repartition(5), "id"))
    assert sampled != rows(sample(population, "id", seed=1))


def test_duplicate_rows_are_sampled_independently_and_numbered_consecutively(either):
    sampled = rows(
        sample_each_row(either.range(5000).selectExpr("7 AS key"), "key"), "draw"
    )
    assert abs(len(sampled) - 500) < 6 * 500**0.5
    assert sampled == [(draw,) for draw in range(1, len(sampled) + 1)]


def test_profile_chunks_concatenate_to_full_profile(huge):
    rng = random.Random(3)
    texts = {i: rng.choice(["", None, f"t{i}", f" t{i} "]) for i in range(60)} | {
        30: "copied"
    }
    reviews = [
        ("hot", i, text)
        for i, text in texts.items()
        for _ in range(40 if i == 30 else 1)
    ]
    reviews += [
        ("cold", 1, "a"),
        ("blank", 1, None),
        (None, 1, "a"),
        *[("mute", 1, None)] * 50,
    ]
    df = table(
        huge,
        "key string, review_id int, text string",
        *rng.sample(reviews, len(reviews)),
    )
    hot_texts = [text for key, _, text in reviews if key == "hot" and text is not None]
    chunks = [hot_texts[start : start + 7] for start in range(0, len(hot_texts), 7)]
    assert rows(profiles.concat_in_pieces(df, "key", piece_rows=7)) == [
        ("cold", 0, 1, "a"),
        *(("hot", i, len(chunk), " ".join(chunk)) for i, chunk in enumerate(chunks)),
    ]
    assert rows(profiles.concat_by_key(df, "key")) == [
        ("blank", 1, ""),
        ("cold", 1, "a"),
        ("hot", 99, " ".join(hot_texts)),
        ("mute", 50, ""),
    ]


@pytest.mark.parametrize(
    "n_rows, most_bytes, in_pieces",
    [(2000, 10**6, False), (2001, 10**6, True), (2000, 99, True)],
)
def test_concat_keeps_tied_texts_in_same_order_with_or_without_chunking(
    spark, n_rows, most_bytes, in_pieces
):
    spark.conf.set(settings.HOT_KEY_BYTES.name, most_bytes)
    reviews = [("key", i % 7 or None, f"t{i % 1400}") for i in range(n_rows)]
    ordered = sorted(
        reviews,
        key=lambda review: (review[1] or 0, hashlib.md5(review[2].encode()).digest()),
    )
    concatenated = profiles.concat_by_key(
        table(spark, "key string, review_id int, text string", *reviews), "key"
    )
    assert rows(concatenated) == [
        ("key", n_rows, " ".join(text for *_, text in ordered))
    ]
    assert ("piece" in physical_plan(concatenated)) == in_pieces


def test_concat_rejects_oversized_profile_regardless_of_row_count(either, monkeypatch):
    monkeypatch.setattr(profiles, "MAX_PROFILE_BYTES", 100)
    with pytest.raises(ValueError, match="in pieces"):
        profiles.concat_by_key(
            either.range(50).selectExpr(
                "'hot' AS key", "id AS review_id", "'taco' AS text"
            ),
            "key",
        )


def test_top_per_group_ranks_salted_groups_first_for_large_limit(huge):
    huge.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    top_rows = top_per_group(
        huge.range(900).selectExpr("id % 2 AS key", "id"), "key", ["id"], 20
    )
    assert rows(top_rows, "id", "place") == [(i, i // 2 + 1) for i in range(40)]
    assert physical_plan(top_rows).count("Window [") == 2
