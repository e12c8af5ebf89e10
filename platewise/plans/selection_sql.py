"""DuckDB SQL for the results of ``selection``."""

from platewise.plans import sql_parts as sql

TOP_USERS_TEXT_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY review_count DESC NULLS LAST, user_id, name NULLS LAST) AS place, *
FROM reviewers ORDER BY place LIMIT 10"""

OPEN_RESTAURANTS_SQL = f"""
SELECT business_id, min(name) AS name, (SELECT count(*) FROM reviews r WHERE r.business_id = b.business_id) AS n_reviews
FROM businesses b WHERE {sql.IS_RESTAURANT} GROUP BY business_id"""

POSITIVE_REVIEWS_SQL = f"""
SELECT review_id, user_id, {sql.STARS} AS rating, text AS reviews FROM reviews WHERE {sql.IS_POSITIVE}"""

BUSY_RESTAURANT_REVIEWS_SQL = f"""
SELECT review_id, business_id, text, count(*) OVER (PARTITION BY business_id) AS n_reviews
FROM reviews WHERE {sql.IS_RESTAURANT} QUALIFY n_reviews >= 1000"""

SAMPLE_REVIEWS_SQL = sql.build_query(
    "copies AS (SELECT *, review_id || '/' || (row_number() OVER (PARTITION BY review_id) - 1) AS copy FROM reviews)",
    f"drawn AS (SELECT *, unnest(range({sql.sample_draw_count('copy', 42)})) FROM copies)",
    "SELECT review_id, row_number() OVER (PARTITION BY review_id) AS draw, business_id, text FROM drawn",
)

SAMPLE_REVIEWS_PER_RESTAURANT_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    f"""SELECT business_id, {sql.RANK}, review_id, text FROM once WHERE {sql.IS_RESTAURANT}
    {sql.first(100, "business_id", "md5('42:' || review_id), review_id")}""",
)

RANDOM_USER_COHORT_SQL = f"""
SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id), user_id) AS place,
       count(*) AS n_positive, count(*) OVER () AS n_eligible
FROM reviews WHERE {sql.IS_LIKED} GROUP BY user_id HAVING count(*) >= 100 ORDER BY place LIMIT 10"""

THRESHOLD_COVERAGE_SQL = sql.build_query(
    sql.DOCUMENTS,
    "sizes AS (SELECT side, id, count(*) AS n FROM docs GROUP BY ALL)",
    """SELECT side, size, count(*) FILTER (n = size) AS n_exact, count(*) AS n_at_least, sum(n)::BIGINT AS rows_at_least
    FROM (SELECT DISTINCT side, n AS size FROM sizes) JOIN sizes USING (side) WHERE n >= size GROUP BY side, size""",
)

USER_PROFILES_ALL_SQL = f"""
SELECT user_id, count(*) AS n_reviews, coalesce(string_agg(text, ' ' ORDER BY review_id), '') AS reviews
FROM reviews WHERE {sql.IS_LIKED} GROUP BY user_id"""

RESTAURANT_PROFILE_PIECES_SQL = f"""
SELECT business_id, piece, count(*) AS n_reviews, string_agg(text, ' ' ORDER BY review_id) AS reviews FROM (
    SELECT *, (row_number() OVER (PARTITION BY business_id ORDER BY review_id) - 1) // 1000 AS piece
    FROM reviews WHERE {sql.IS_RESTAURANT} AND text IS NOT NULL)
GROUP BY business_id, piece"""
