"""DuckDB SQL for the exact results of ``recommendations``."""

from platewise.plans import sql_parts as sql
from platewise.plans.intake_sql import MERGE_BUSINESS_FILES_SQL, MERGE_REVIEW_FILES_SQL

_ALL_SCORES = f"{sql.VECTORS}, {sql.SCORES}"
_UNVISITED_SCORES = "scores ANTI JOIN reviews USING (user_id, business_id)"


def _holdout(terms_cte: str = sql.TERM_OCCURRENCES) -> str:
    return f"""
    history AS (SELECT * FROM reviews WHERE posted_at < '2024-01-01'),
    {sql.documents("history")}, {terms_cte}, {sql.weights()}, {sql.SCORES}, {sql.DISTINCT_REVIEWS},
    discoveries AS (
        SELECT * FROM once ANTI JOIN history USING (user_id, business_id) WHERE posted_at >= '2024-01-01'
        AND user_id IN (SELECT id FROM docs WHERE side = 'user')
        AND business_id IN (SELECT id FROM docs WHERE side = 'business'))"""


_HOLDOUT = _holdout()

_TEXT_RECOMMENDATIONS = f"""lists AS (
    SELECT user_id, business_id, {sql.RANK} FROM scores ANTI JOIN history USING (user_id, business_id)
    {sql.first(10, "user_id", sql.BUSINESS_RANK_ORDER)})"""


def _home_cities(reviews_table: str) -> str:
    return f"""
    cities AS (
        SELECT business_id,
               min(translate(trim(city, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS city
        FROM businesses WHERE trim(city, ' ') <> '' GROUP BY business_id),
    homes AS (
        SELECT user_id, city FROM {reviews_table} JOIN cities USING (business_id) WHERE user_id IS NOT NULL
        GROUP BY user_id, city {sql.first(1, "user_id", "count(*) DESC, city")})"""


def _popular_nearby(reviews_table: str, k: int) -> str:
    return f"""{_home_cities(reviews_table)},
    likes AS (
        SELECT business_id, count(DISTINCT review_id) AS n_likes FROM {reviews_table}
        WHERE {sql.IS_POSITIVE} AND {sql.IS_RESTAURANT} GROUP BY business_id),
    nearby AS (
        SELECT user_id, city, {sql.RANK}, business_id, n_likes
        FROM homes JOIN cities USING (city) JOIN likes USING (business_id)
        ANTI JOIN {reviews_table} USING (user_id, business_id) {sql.first(k, "user_id", "n_likes DESC, business_id")})"""


def _hits(recommendations_table: str) -> str:
    return f"""SELECT user_id, count(*) AS n_targets, count(place) AS n_hits, min(place) AS first_hit
    FROM (SELECT DISTINCT user_id, business_id FROM discoveries WHERE {sql.IS_POSITIVE})
    LEFT JOIN {recommendations_table} USING (user_id, business_id) GROUP BY user_id"""


def holdout_summary(terms_cte: str) -> str:
    """Build the query for the recommender's holdout metrics, using the profile terms defined by ``terms_cte``."""
    return sql.build_query(
        _holdout(terms_cte),
        _TEXT_RECOMMENDATIONS,
        f"""SELECT (SELECT count(*) FROM idf WHERE scope = 'business') AS n_terms,
               coalesce(sum(n_targets), 0)::BIGINT AS n_targets, coalesce(sum(n_hits), 0)::BIGINT AS n_hits,
               avg(coalesce(1 / first_hit, 0)) AS mrr
        FROM ({_hits("lists")})""",
    )


RECOMMEND_EVERYONE_SQL = sql.build_query(
    sql.DOCUMENTS,
    sql.TERM_OCCURRENCES,
    sql.LEXICON,
    "stemmed AS (SELECT side, id, stem AS word FROM uses JOIN lexicon USING (word))",
    sql.weights("stemmed"),
    sql.SCORES,
    sql.BEST_MATCHES,
    """SELECT user_id, user_name, business_id, business_name, score
    FROM (SELECT DISTINCT id AS user_id FROM docs WHERE side = 'user') LEFT JOIN best USING (user_id)
    LEFT JOIN (SELECT user_id, min(name) AS user_name FROM reviewers GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT business_id, min(name) AS business_name FROM businesses GROUP BY ALL) USING (business_id)""",
)

RECOMMEND_SAMPLED_CANDIDATES_SQL = sql.build_query(
    f"""docs AS (
        SELECT 'user' AS side, user_id AS id, text FROM reviews WHERE {sql.IS_LIKED}
        UNION ALL
        SELECT 'business', business_id || unnest(range({sql.sample_draw_count("business_id", 43)})), text
        FROM reviews WHERE {sql.IS_RESTAURANT})""",
    sql.TERM_OCCURRENCES,
    sql.weights(),
    sql.SCORES,
    f"""SELECT * FROM (SELECT user_id, left(business_id, -1) AS business_id, score FROM scores)
    {sql.first(1, "user_id", sql.BUSINESS_RANK_ORDER)}""",
)

RECOMMEND_UNVISITED_SQL = sql.build_query(
    _ALL_SCORES,
    f"SELECT user_id, {sql.RANK}, business_id, score FROM {_UNVISITED_SCORES} {sql.first(5, 'user_id', sql.BUSINESS_RANK_ORDER)}",
)

RECOMMEND_PRUNED_VOCABULARY_SQL = sql.build_query(
    sql.DOCUMENTS,
    sql.TERM_OCCURRENCES,
    sql.weights(
        keep=f"""word NOT IN {sql.STOP_WORDS}
        AND word NOT IN (SELECT word FROM idf WHERE scope = 'business' AND 2 * df > n_profiles)"""
    ),
    sql.SCORES,
    sql.BEST_MATCHES,
    "SELECT * FROM best",
)

RECOMMEND_SHARED_IDF_SQL = sql.build_query(
    sql.DOCUMENTS,
    sql.TERM_OCCURRENCES,
    sql.weights(scope="'both'"),
    sql.SCORES,
    sql.BEST_MATCHES,
    "SELECT * FROM best",
)

RECOMMEND_IN_HOME_CITY_SQL = sql.build_query(
    _ALL_SCORES,
    _home_cities("reviews"),
    f"""SELECT user_id, city, business_id, score
    FROM scores JOIN cities USING (business_id) JOIN homes USING (user_id, city)
    {sql.first(1, "user_id", sql.BUSINESS_RANK_ORDER)}""",
)

RECOMMEND_POPULAR_NEARBY_SQL = sql.build_query(
    _popular_nearby("reviews", 5), "SELECT * FROM nearby"
)

RESTAURANT_AUDIENCE_SQL = sql.build_query(
    _ALL_SCORES,
    f"""SELECT business_id, {sql.RANK}, user_id, score FROM {_UNVISITED_SCORES}
    {sql.first(10, "business_id", "round(score, 9) DESC, user_id")}""",
)

EXPLAIN_RECOMMENDATIONS_SQL = sql.build_query(
    _ALL_SCORES,
    sql.BEST_MATCHES,
    """parts AS (
        SELECT user_id, business_id, u.word, u.unit_weight * b.unit_weight AS contribution FROM best
        JOIN units u ON u.side = 'user' AND u.id = user_id
        JOIN units b ON b.side = 'business' AND b.id = business_id AND b.word = u.word)""",
    f"""SELECT user_id, {sql.RANK}, business_id, word, contribution FROM parts
    {sql.first(5, "user_id", "round(contribution, 9) DESC, word")}""",
)

RECOMMENDATION_CONCENTRATION_SQL = sql.build_query(
    _ALL_SCORES,
    sql.BEST_MATCHES,
    """SELECT business_id, count(user_id) AS n_users, count(visited) AS n_visited,
           count(user_id) / greatest((SELECT count(*) FROM best), 1) AS share, avg(score) AS mean_score
    FROM (SELECT DISTINCT id AS business_id FROM docs WHERE side = 'business') LEFT JOIN best USING (business_id)
    LEFT JOIN (SELECT DISTINCT user_id, business_id, true AS visited FROM reviews) USING (user_id, business_id)
    GROUP BY business_id""",
)

HOLDOUT_HIT_RATE_SQL = sql.build_query(_HOLDOUT, _TEXT_RECOMMENDATIONS, _hits("lists"))

COMPARE_RECOMMENDERS_SQL = sql.build_query(
    _HOLDOUT,
    _TEXT_RECOMMENDATIONS,
    _popular_nearby("history", 10),
    f"""anywhere AS (
        SELECT user_id, business_id, {sql.RANK} FROM (FROM (SELECT DISTINCT user_id FROM discoveries), likes)
        ANTI JOIN history USING (user_id, business_id) {sql.first(10, "user_id", "n_likes DESC, business_id")})""",
    " UNION ALL ".join(
        f"""SELECT '{method}' AS method, count(*) AS n_users, coalesce(sum(n_targets), 0)::BIGINT AS n_targets,
               coalesce(sum(n_hits), 0)::BIGINT AS n_hits, avg(coalesce(1 / first_hit, 0)) AS reciprocal_rank
        FROM ({_hits(table)})"""
        for method, table in (
            ("text", "lists"),
            ("popular_anywhere", "anywhere"),
            ("popular_nearby", "nearby"),
        )
    ),
)

SIMILARITY_BY_LATER_RATING_SQL = sql.build_query(
    _HOLDOUT,
    f"""SELECT floor({sql.STARS})::BIGINT AS rating, count(*) AS n_reviews, avg(coalesce(score, 0)) AS mean_score
    FROM discoveries LEFT JOIN scores USING (user_id, business_id) WHERE {sql.STARS} BETWEEN 1 AND 5 GROUP BY ALL""",
)


def _best_matches(reviews_table: str, businesses_table: str) -> str:
    """Build the best-match query for one snapshot of the tables, using the IDF weights in ``fitted``."""
    return sql.build_query(
        sql.documents(reviews_table, businesses=businesses_table),
        sql.TERM_OCCURRENCES,
        """units AS (
            SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY side, id)) AS unit_weight FROM (
                SELECT side, id, word, count(*) * idf AS weight FROM uses JOIN fitted USING (side, word)
                GROUP BY side, id, word, idf))""",
        sql.SCORES,
        sql.BEST_MATCHES,
        "SELECT * FROM best",
    )


_STARTING_IDF = sql.build_query(
    sql.documents("once", businesses="listed"),
    sql.TERM_OCCURRENCES,
    sql.weights(),
    "SELECT scope AS side, word, idf FROM idf WHERE idf > 0",
)

REFRESH_RECOMMENDATIONS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    f"listed AS (SELECT * FROM businesses {sql.first(1, 'business_id', 'name, city, is_open, categories')})",
    f"new_reviews AS MATERIALIZED ({MERGE_REVIEW_FILES_SQL})",
    f"new_businesses AS MATERIALIZED ({MERGE_BUSINESS_FILES_SQL})",
    f"fitted AS MATERIALIZED ({_STARTING_IDF})",
    f"earlier AS (SELECT user_id, business_id AS old_business_id FROM ({_best_matches('once', 'listed')}))",
    f"later AS ({_best_matches('new_reviews', 'new_businesses')})",
    f"""SELECT user_id, old_business_id, business_id, score, CASE
        WHEN old_business_id IS NULL THEN 'added' WHEN business_id IS NULL THEN 'removed'
        WHEN business_id = old_business_id THEN 'kept'
        WHEN old_business_id IN (SELECT business_id FROM new_reviews WHERE {sql.is_restaurant("new_businesses")})
        THEN 'changed' ELSE 'withdrawn' END AS status
    FROM earlier FULL JOIN later USING (user_id)""",
)
