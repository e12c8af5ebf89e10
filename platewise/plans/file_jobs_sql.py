"""DuckDB reference queries for ``file_jobs``."""

from platewise.plans import sql_parts as sql

_CSV_REVIEWS = """csv AS (
    SELECT review_id, nullif(user_id, '') AS user_id, nullif(business_id, '') AS business_id,
           nullif(stars, '') AS stars, nullif(text, '') AS text FROM reviews)"""

_CONCAT_REVIEWS = "coalesce(string_agg(text, ' ' ORDER BY review_id), '') AS reviews"
_ALL_USER_PROFILES = f"user_profiles AS (SELECT user_id, {_CONCAT_REVIEWS} FROM csv WHERE {sql.IS_LIKED} GROUP BY user_id)"
_COHORT_PROFILES = f"""user_profiles AS (
    SELECT user_id, {_CONCAT_REVIEWS} FROM csv WHERE {sql.IS_LIKED}
    GROUP BY user_id HAVING count(*) = 100 ORDER BY user_id LIMIT 10)"""
_BUSY_RESTAURANT_PROFILES = f"""business_profiles AS (
    SELECT business_id, count(*) AS n_drawn, {_CONCAT_REVIEWS} FROM (
        SELECT *, unnest(range({sql.sample_draw_count("review_id", 42)})) FROM (
            SELECT * FROM csv WHERE {sql.IS_RESTAURANT} QUALIFY count(*) OVER (PARTITION BY business_id) >= 1000))
    GROUP BY business_id)"""
_HASH_BUCKETS = """buckets AS (
    SELECT side, id, hash % 1048576 AS word FROM uses JOIN lexicon USING (word) JOIN hashes ON term = stem)"""


def _cleaned_profiles(profiles_cte: str, source: str, key: str) -> str:
    cleaned_cte = sql.cleaned("cleaned", source, key, "reviews")
    return sql.build_query(
        _CSV_REVIEWS,
        profiles_cte,
        sql.LEXICON,
        cleaned_cte,
        f"SELECT {key}, n_words, stemmed AS reviews FROM cleaned",
    )


def _named_matches(user_profiles_cte: str) -> str:
    return sql.build_query(
        _CSV_REVIEWS,
        user_profiles_cte,
        _BUSY_RESTAURANT_PROFILES,
        """docs AS (
            SELECT 'user' AS side, user_id AS id, reviews AS text FROM user_profiles
            UNION ALL SELECT 'business', business_id, reviews FROM business_profiles)""",
        sql.TERM_OCCURRENCES,
        sql.LEXICON,
        sql.hashes("lexicon", "stem"),
        _HASH_BUCKETS,
        sql.weights("buckets"),
        sql.SCORES,
        sql.BEST_MATCHES,
        """SELECT user_name, user_id, business_name, business_id, score FROM best
        JOIN (SELECT user_id, min(nullif(name, '')) AS user_name FROM reviewers GROUP BY ALL) USING (user_id)
        JOIN (SELECT business_id, min(nullif(name, '')) AS business_name FROM businesses GROUP BY ALL)
        USING (business_id)""",
    )


def sampling_loss(min_reviews: int) -> str:
    """Build the sampling loss query. A digit appended to the id distinguishes copies of a sampled profile."""
    restaurant_queries = {
        "whole": "SELECT 'business', business_id || 0, text FROM busy",
        "reviews": "SELECT 'business', business_id || 0, text FROM drawn",
        "both": f"SELECT 'business', business_id || unnest(range({sql.sample_draw_count('business_id', 43)})), text FROM drawn",
    }

    def build_vectors_sql(run: str) -> str:
        users_sql = (
            f"SELECT 'user' AS side, user_id AS id, text FROM csv WHERE {sql.IS_LIKED}"
        )
        docs_cte = f"docs AS ({users_sql} UNION ALL {restaurant_queries[run]})"
        return sql.build_query(
            docs_cte,
            sql.TERM_OCCURRENCES,
            _HASH_BUCKETS,
            sql.weights("buckets"),
            f"SELECT '{run}' AS run, * FROM units",
        )

    return sql.build_query(
        _CSV_REVIEWS,
        f"""busy AS (
            FROM csv WHERE {sql.IS_RESTAURANT} QUALIFY count(*) OVER (PARTITION BY business_id) >= {min_reviews})""",
        f"drawn AS (SELECT *, unnest(range({sql.sample_draw_count('review_id', 42)})) FROM busy)",
        sql.LEXICON,
        sql.hashes("lexicon", "stem"),
        f"vectors AS MATERIALIZED ({' UNION ALL '.join(f'({build_vectors_sql(run)})' for run in restaurant_queries)})",
        """scores AS MATERIALIZED (
            SELECT run, u.id AS user_id, left(b.id, -1) AS business_id, sum(u.unit_weight * b.unit_weight) AS score
            FROM vectors u JOIN vectors b USING (run, word) WHERE u.side = 'user' AND b.side = 'business'
            GROUP BY run, u.id, b.id)""",
        f"best AS (FROM scores {sql.first(1, 'run, user_id', sql.BUSINESS_RANK_ORDER)})",
        f"""SELECT run, user_id, business_id, score, if(score > 0, coalesce(whole, 0), NULL) AS whole_score
        FROM (SELECT DISTINCT unnest({list(restaurant_queries)}) AS run, user_id FROM csv WHERE {sql.IS_LIKED})
        LEFT JOIN best USING (run, user_id)
        LEFT JOIN (SELECT user_id, business_id, score AS whole FROM scores WHERE run = 'whole')
        USING (user_id, business_id)""",
    )


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM corpus_lines)
GROUP BY word"""

TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY review_count DESC NULLS LAST, user_id NULLS LAST, name NULLS LAST) AS place, * FROM (
    SELECT nullif(user_id, '') AS user_id, nullif(name, '') AS name,
           {sql.whole_number("trim(review_count, ' ')")} AS review_count FROM reviewers)
ORDER BY place LIMIT 10"""

GROUP_USER_REVIEWS_SQL = sql.build_query(
    _CSV_REVIEWS, _COHORT_PROFILES, "SELECT * FROM user_profiles"
)

GROUP_BUSINESS_REVIEWS_SQL = sql.build_query(
    _CSV_REVIEWS, _BUSY_RESTAURANT_PROFILES, "SELECT * FROM business_profiles"
)

FIT_SPELLING_MODEL_SQL = sql.build_query(sql.KNOWN_WORDS, "SELECT * FROM known")

CLEAN_USER_PROFILES_SQL = _cleaned_profiles(
    _ALL_USER_PROFILES, "user_profiles", "user_id"
)

CLEAN_BUSINESS_PROFILES_SQL = _cleaned_profiles(
    _BUSY_RESTAURANT_PROFILES, "business_profiles", "business_id"
)

RECOMMEND_FROM_PROFILES_SQL = _named_matches(_ALL_USER_PROFILES)

RECOMMEND_FROM_REVIEWS_SQL = _named_matches(_COHORT_PROFILES)

MEASURE_SAMPLING_LOSS_SQL = sampling_loss(1000)

EXPORT_REVIEWS_CSV_SQL = sql.build_query(_CSV_REVIEWS, "SELECT * FROM csv")
