"""Recommend restaurants by text similarity between their reviews and a user's positive reviews.

Users and restaurants are weighted by separate IDF models unless stated otherwise.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import DEFAULT_FEATURES, feature_bucket
from platewise.functions.text import ascii_lower, space_separated
from platewise.operators.cleaning import cleaning_lexicon
from platewise.operators.documents import (
    Documents,
    profile_documents,
    restaurant_documents,
    user_documents,
)
from platewise.operators.features import (
    TermCounts,
    fit_idf,
    term_frequency,
    tfidf,
    weigh,
)
from platewise.operators.joins import attach_names, min_name_per_id, join_dimension
from platewise.operators.ranking import top_scores_per_group
from platewise.operators.sampling import DEFAULT_FRACTION, sample_with_replacement
from platewise.operators.similarity import Vectors, term_contributions, top_matches
from platewise.operators.text import listed_words
from platewise.operators.tiles import Packed
from platewise.session import run_concurrently, map_concurrently
from platewise.sources.scratch import materialize

# Differs from the review sampling seed so that the two samples are independent.
CANDIDATE_SEED = 43


def document_vectors(docs: Documents) -> DataFrame:
    """Compute TF-IDF vectors from the documents' normalized words."""
    return weigh(term_frequency(docs))


def term_counts_per_side(*corpora: Documents) -> list[TermCounts]:
    """Compute and materialize term counts for each corpus."""
    return map_concurrently(
        corpora[0].spark, lambda docs: term_frequency(docs).stored(), corpora
    )


def vectors_per_side(*corpora: Documents) -> list[DataFrame]:
    """Compute ``document_vectors`` for each corpus."""
    return map_concurrently(corpora[0].spark, document_vectors, corpora)


def profile_vectors(reviews: DataFrame, businesses: DataFrame) -> list[DataFrame]:
    """Compute TF-IDF vectors for all users and all open restaurants."""
    return vectors_per_side(
        user_documents(reviews), restaurant_documents(reviews, businesses)
    )


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Return each review's user and business ids as ``left_id`` and ``right_id``."""
    return reviews.selectExpr("user_id AS left_id", "business_id AS right_id")


def as_recommendations(matches: DataFrame) -> DataFrame:
    return matches.withColumnsRenamed({"left_id": "user_id", "right_id": "business_id"})


def best_restaurants(users: Vectors, restaurants: Vectors) -> DataFrame:
    """Return the most similar ``business_id`` and its ``score`` for each ``user_id`` with a positive score."""
    return as_recommendations(top_matches(users, restaurants)).drop("place")


def best_unvisited_restaurants(
    reviews: DataFrame,
    users: DataFrame,
    restaurants: DataFrame,
    k: int,
    normalize: bool = True,
) -> DataFrame:
    """Return the ``k`` most similar restaurants that each user has not reviewed, ranked by ``place``."""
    matches = top_matches(
        users, restaurants, k, exclude=reviewed_pairs(reviews), unit=normalize
    )
    return as_recommendations(matches).select(
        "user_id", "place", "business_id", "score"
    )


def sampled_vectors_from_counts(
    counts: DataFrame, ids: DataFrame, fraction: float, seed: int = CANDIDATE_SEED
) -> DataFrame:
    """Build vectors from materialized counts for ids sampled with replacement. Every draw counts toward the IDF."""
    sample = partial(sample_with_replacement, key="id", fraction=fraction, seed=seed)
    idf = materialize(fit_idf(TermCounts(sample(counts), sample(ids).count())))
    return tfidf(sample(counts).filter("draw = 1").drop("draw"), idf)


def sampled_vectors(
    docs: Documents,
    fraction: float = DEFAULT_FRACTION,
    seed: int = CANDIDATE_SEED,
    **tf_options
) -> DataFrame:
    """Apply ``sampled_vectors_from_counts`` to documents, counting terms only for the sampled ones."""
    sampled_ids = materialize(
        sample_with_replacement(docs.ids(), "id", fraction, seed)
        .filter("draw = 1")
        .select("id")
    )
    return sampled_vectors_from_counts(
        term_frequency(Documents(docs.texts, sampled_ids), **tf_options).stored().rows,
        sampled_ids,
        fraction,
        seed,
    )


def shared_idf_vectors(
    user_docs: Documents, restaurant_docs: Documents
) -> list[DataFrame]:
    """Compute user and restaurant vectors with a single IDF model fitted on both corpora."""
    user_counts, restaurant_counts = term_counts_per_side(user_docs, restaurant_docs)
    combined_counts = TermCounts(
        user_counts.rows.unionByName(restaurant_counts.rows),
        user_counts.n_documents + restaurant_counts.n_documents,
    )
    idf = materialize(fit_idf(combined_counts))
    return [tfidf(user_counts.rows, idf), tfidf(restaurant_counts.rows, idf)]


def pruned_vectors(
    user_docs: Documents,
    restaurant_docs: Documents,
    stop_words: DataFrame,
    max_doc_fraction: float = 0.5,
) -> list[DataFrame]:
    """Vectorize both corpora, excluding stop words and terms in more than ``max_doc_fraction`` of the restaurants."""
    user_counts, restaurant_counts = term_counts_per_side(user_docs, restaurant_docs)
    common_terms = fit_idf(restaurant_counts).filter(
        F.col("df") > max_doc_fraction * restaurant_counts.n_documents
    )
    excluded_terms = materialize(
        common_terms.select("term").union(listed_words(stop_words)).distinct()
    )

    def build_vectors(tf: TermCounts) -> DataFrame:
        # Keep excluded terms in the model with zero weight so that their many count rows are never shuffled.
        idf_model = fit_idf(tf).join(
            excluded_terms.withColumn("silenced", F.lit(0.0)), "term", "left"
        )
        return tfidf(
            tf.rows,
            materialize(
                idf_model.selectExpr("term", "df", "coalesce(silenced, idf) AS idf")
            ),
        )

    return map_concurrently(
        user_docs.spark, build_vectors, [user_counts, restaurant_counts]
    )


def cleaned_counts(
    corpora: Sequence[Documents], spelling: DataFrame, num_features: int | None = None
) -> list[TermCounts]:
    """Count spell-corrected stems, or their hash buckets, in each corpus without rewriting the text."""
    spelling, counts = run_concurrently(
        spelling.sparkSession,
        lambda: materialize(spelling),
        lambda: term_counts_per_side(*corpora),
    )
    words = reduce(
        DataFrame.union, (tf.rows.selectExpr("term AS word") for tf in counts)
    )
    replacement = (
        F.col("stem") if num_features is None else feature_bucket("stem", num_features)
    )
    stems = cleaning_lexicon(materialize(words.distinct()), spelling).select(
        "word", replacement
    )
    return map_concurrently(
        spelling.sparkSession,
        lambda tf: tf.mapped(stems.toDF("term", "replacement")),
        counts,
    )


def cleaned_vectors(
    user_docs: Documents, restaurant_docs: Documents, spelling: DataFrame
) -> list[DataFrame]:
    """Compute user and restaurant vectors over spell-corrected stems."""
    return map_concurrently(
        user_docs.spark, weigh, cleaned_counts([user_docs, restaurant_docs], spelling)
    )


def recommend(
    user_profiles: DataFrame,
    business_profiles: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    fraction: float | None = None,
    num_features: int | None = DEFAULT_FEATURES,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Match cleaned profiles on hashed terms and attach names. Ids not in ``users`` or ``businesses`` are dropped.

    If ``fraction`` is set, the business profiles are first sampled with replacement.
    With ``keep_unmatched``, known users without a match are kept with a null business and score.
    """
    tf_options = {"split": space_separated, "num_features": num_features}
    user_docs = profile_documents(user_profiles, "user_id")
    business_docs = profile_documents(business_profiles, "business_id")

    def build_business_vectors() -> DataFrame:
        if fraction is None:
            return weigh(term_frequency(business_docs, **tf_options))
        return sampled_vectors(business_docs, fraction, **tf_options)

    vectors = run_concurrently(
        users.sparkSession,
        lambda: weigh(term_frequency(user_docs, **tf_options)),
        build_business_vectors,
    )
    recommendations = attach_names(best_restaurants(*vectors), users, businesses)
    if keep_unmatched:
        known_users = (
            user_docs.ids()
            .toDF("user_id")
            .join(min_name_per_id(users, "user_id", "user_name"), "user_id")
        )
        recommendations = known_users.join(
            recommendations.drop("user_name"), "user_id", "left"
        )
    return recommendations.select(
        "user_name", "user_id", "business_name", "business_id", "score"
    )


def recommend_everyone(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame, spelling: DataFrame
) -> DataFrame:
    """Return the best match on fully cleaned text for every user with a positive review, or nulls if there is none."""
    user_docs = user_documents(reviews)
    matches = best_restaurants(
        *cleaned_vectors(user_docs, restaurant_documents(reviews, businesses), spelling)
    )
    user_matches = user_docs.ids().toDF("user_id").join(matches, "user_id", "left")
    recommendations = attach_names(user_matches, users, businesses, "left")
    return recommendations.select(
        "user_id", "user_name", "business_id", "business_name", "score"
    )


def business_cities(businesses: DataFrame) -> DataFrame:
    """Return one trimmed, lowercased ``city`` per business, omitting businesses without one."""
    normalized_df = businesses.select(
        "business_id", ascii_lower(F.trim("city")).alias("city")
    )
    return (
        normalized_df.filter("city != ''")
        .groupBy("business_id")
        .agg(F.min("city").alias("city"))
    )


def home_cities(reviews: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each user's most reviewed ``city``, breaking ties alphabetically."""
    reviews_with_city = join_dimension(
        reviews.select("user_id", "business_id").dropna(), cities, "business_id"
    )
    return (
        reviews_with_city.groupBy("user_id", "city")
        .count()
        .groupBy("user_id")
        .agg(F.expr("min_by(city, struct(-count, city)) AS city"))
    )


def recommend_in_home_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each user's most similar restaurant in their home ``city``. Other cities are never scored."""
    cities = business_cities(businesses)
    user_cities, (user_vectors, restaurant_vectors) = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(home_cities(reviews, cities)),
        lambda: profile_vectors(reviews, businesses),
    )
    matches = top_matches(
        user_vectors,
        restaurant_vectors,
        within=(user_cities.toDF("id", "cell"), cities.toDF("id", "cell")),
    )
    return (
        as_recommendations(matches)
        .join(user_cities, "user_id")
        .select("user_id", "city", "business_id", "score")
    )


def explain_matches(
    users: DataFrame, restaurants: DataFrame, n_words: int
) -> DataFrame:
    """Return the words with the highest ``contribution`` to each user's best match, ranked by ``place``."""
    users, restaurants = map_concurrently(
        users.sparkSession, Packed.of, (users, restaurants)
    )
    contributions = term_contributions(
        materialize(top_matches(users, restaurants)), users, restaurants, n_words
    )
    top_terms = as_recommendations(
        top_scores_per_group(contributions, "left_id", "contribution", "term", n_words)
    )
    return top_terms.selectExpr(
        "user_id", "place", "business_id", "term AS word", "contribution"
    )
