"""Build text profiles by concatenating all reviews of a user or restaurant, separated by spaces.

A profile is a single value, so its final aggregation runs in one task and it cannot exceed 2 GB.
Where that matters, use ``concat_in_pieces``, or skip profiles: ``features.term_frequency`` computes
term counts directly from the reviews.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.functions.hashing import DEFAULT_SEED
from platewise.operators.counting import keys_with_count, keys_with_min_count
from platewise.operators.filters import positive_user_reviews, open_restaurant_ids
from platewise.operators.joins import (
    semi_join,
    join_dimension,
    store_unless_broadcastable,
)
from platewise.operators.ranking import assign_index, take_keys
from platewise.operators.sampling import DEFAULT_FRACTION, sample_with_replacement
from platewise.operators.skew import replicate_rows
from platewise.session import shuffle_partitions
from platewise.sources.scratch import materialize, materialize_with_metrics

PROLIFIC_USER_REVIEWS = 100
BUSY_RESTAURANT_REVIEWS = 1000
COHORT_SIZE = 10
PIECE_ROWS = 1000

MAX_PROFILE_BYTES = 2**31 - 2**10


def _concat_ordered(text: str, order_by: str) -> Column:
    return F.expr(
        f"coalesce(listagg(`{text}`, ' ') WITHIN GROUP (ORDER BY `{order_by}`), '')"
    ).alias("reviews")


def _with_sort_key(df: DataFrame, key: str, text: str, order_by: str) -> DataFrame:
    """Select the key, ``_text`` and sort key ``_run``. A text hash breaks ties, so only duplicates share a sort key."""
    sort_key = F.struct(
        F.col(order_by).alias("order"), F.unhex(F.md5(text)).alias("digest")
    )
    return df.filter(F.isnotnull(key)).select(
        key, sort_key.alias("_run"), F.col(text).alias("_text")
    )


def concat_in_pieces(
    df: DataFrame,
    key: str,
    text: str = "text",
    order_by: str = "review_id",
    piece_rows: int = PIECE_ROWS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Concatenate each key's non-null texts in chunks of ``piece_rows``, limited to the keys in ``only`` if given.

    Returns the key, a 0-based ``piece``, ``n_reviews`` and ``reviews``. Ties in ``order_by`` are broken by
    the text's MD5. Duplicates are counted rather than shuffled, and indexing does not shuffle any text.
    """
    keyed_df = _with_sort_key(df, key, text, order_by).dropna(subset="_text")
    duplicate_counts = keyed_df.groupBy(key, "_run").agg(F.count("*").alias("copies"))
    if only is not None:
        duplicate_counts = semi_join(duplicate_counts, only, key)
    indexed_df = assign_index(
        duplicate_counts, ["_run"], within=[key], width="copies"
    ).selectExpr(
        "*",
        f"idx div {piece_rows} AS first_piece",
        f"(idx + copies - 1) div {piece_rows} - first_piece + 1 AS pieces",
    )
    piece_assignments = replicate_rows(indexed_df, "pieces", "step").selectExpr(
        f"`{key}`",
        "_run",
        "first_piece + step AS piece",
        f"cast(least(idx + copies, (piece + 1) * {piece_rows}) - greatest(idx, piece * {piece_rows}) AS int) AS copies",
    )
    distinct_texts = keyed_df.groupBy(key, "_run").agg(F.min("_text").alias("_text"))
    return (
        piece_assignments.join(distinct_texts, [key, "_run"])
        .withColumn("_text", F.array_join(F.array_repeat("_text", "copies"), " "))
        .groupBy(key, "piece")
        .agg(F.sum("copies").alias("n_reviews"), _concat_ordered("_text", "_run"))
    )


def concat_by_key(
    df: DataFrame, key: str, text: str = "text", order_by: str = "review_id"
) -> DataFrame:
    """Concatenate each non-null key's non-null texts in order as ``reviews``. ``n_reviews`` counts all its rows.

    Ties in ``order_by`` are broken by the text's MD5. Hot keys (many bytes, or over half a partition's
    rows) are sorted and concatenated in chunks across the cluster, so the final aggregation only merges
    the chunks. Raises ``ValueError`` rather than truncating a profile that exceeds ``MAX_PROFILE_BYTES``.
    """

    def concat_directly(input_df: DataFrame) -> DataFrame:
        sortable_df = _with_sort_key(input_df, key, text, order_by)
        return sortable_df.groupBy(key).agg(
            F.count("*").alias("n_reviews"), _concat_ordered("_text", "_run")
        )

    spark = df.sparkSession
    keyed_df = df.filter(F.isnotnull(key))
    key_sizes, metrics = materialize_with_metrics(
        keyed_df.groupBy(key).agg(
            F.count("*").alias("n_reviews"),
            F.sum(F.octet_length(text) + 1).alias("bytes"),
        ),
        rows=F.sum("n_reviews"),
        most_rows=F.max("n_reviews"),
        most_bytes=F.max("bytes"),
    )
    if metrics["most_bytes"] > MAX_PROFILE_BYTES:
        oversized = key_sizes.orderBy(F.desc("bytes")).first()
        raise ValueError(
            f"the profile of {oversized[key]!r} needs {oversized['bytes']} bytes; build it in pieces"
        )
    row_limit = max(
        settings.HOT_KEY_ROWS.of(spark),
        metrics["rows"] // (2 * shuffle_partitions(spark)),
    )
    byte_limit = settings.HOT_KEY_BYTES.of(spark)
    if metrics["most_rows"] <= row_limit and metrics["most_bytes"] <= byte_limit:
        return concat_directly(keyed_df)

    hot_keys = store_unless_broadcastable(
        key_sizes.filter(
            (F.col("n_reviews") > row_limit) | (F.col("bytes") > byte_limit)
        ).drop("bytes")
    )
    pieces = concat_in_pieces(
        join_dimension(keyed_df, hot_keys, key, "left_semi", rows="n_reviews"),
        key,
        text,
        order_by,
    )
    hot_profiles = hot_keys.join(
        pieces.groupBy(key).agg(_concat_ordered("reviews", "piece")), key, "left"
    ).fillna("", ["reviews"])
    return concat_directly(
        join_dimension(keyed_df, hot_keys, key, "left_anti", rows="n_reviews")
    ).unionByName(hot_profiles)


def frequently_reviewed_restaurants(
    reviews: DataFrame,
    businesses: DataFrame,
    min_reviews: int = BUSY_RESTAURANT_REVIEWS,
) -> DataFrame:
    """Return open restaurants with at least ``min_reviews`` review rows, with the count as ``n``."""
    review_counts = keys_with_min_count(reviews, "business_id", min_reviews)
    return review_counts.join(
        open_restaurant_ids(businesses), "business_id", "left_semi"
    )


def cohort_reviews(
    reviews: DataFrame,
    n_reviews: int,
    n_users: int | None,
    at_least: bool = False,
    seed: int | None = None,
) -> DataFrame:
    """Return the positive reviews of a cohort of users with exactly (or ``at_least``) ``n_reviews`` of them.

    Selects the ``n_users`` lowest ids, a random sample if ``seed`` is set, or all eligible users if ``n_users`` is None.
    """
    positive_reviews = positive_user_reviews(reviews)
    eligible_users = (keys_with_min_count if at_least else keys_with_count)(
        positive_reviews, "user_id", n_reviews
    )
    cohort = materialize(
        eligible_users
        if n_users is None
        else take_keys(eligible_users, "user_id", n_users, seed)
    )
    return semi_join(positive_reviews, cohort, "user_id")


def user_profiles(
    reviews: DataFrame,
    n_reviews: int = PROLIFIC_USER_REVIEWS,
    n_users: int | None = COHORT_SIZE,
    at_least: bool = False,
    seed: int | None = None,
    order_by: str = "review_id",
) -> DataFrame:
    """Build one profile for each user selected by ``cohort_reviews``."""
    return concat_by_key(
        cohort_reviews(reviews, n_reviews, n_users, at_least, seed),
        "user_id",
        order_by=order_by,
    )


def business_profiles(
    businesses: DataFrame,
    reviews: DataFrame,
    min_reviews: int = BUSY_RESTAURANT_REVIEWS,
    fraction: float | None = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    order_by: str = "review_id",
) -> DataFrame:
    """Build profiles of frequently reviewed open restaurants, sampling their reviews unless ``fraction`` is None."""
    selected_reviews = semi_join(
        reviews,
        materialize(frequently_reviewed_restaurants(reviews, businesses, min_reviews)),
        "business_id",
    )
    if fraction is not None:
        selected_reviews = sample_with_replacement(
            selected_reviews, "review_id", fraction, seed
        )
    return concat_by_key(selected_reviews, "business_id", order_by=order_by)
