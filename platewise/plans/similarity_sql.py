"""DuckDB SQL for the exact results of ``similarity``."""

from platewise.plans import sql_parts as sql


def _same_side_pairs(side: str, min_reviews: int = 1) -> str:
    return f"""pairs AS (
        SELECT a.id, b.id AS other_id, sum(a.unit_weight * b.unit_weight) AS score
        FROM (FROM units SEMI JOIN (SELECT side, id FROM docs GROUP BY ALL HAVING count(*) >= {min_reviews})
              USING (side, id)) a
        JOIN units b USING (side, word) WHERE side = '{side}' AND a.id <> b.id GROUP BY ALL)"""


_ACTIVE_USER_SCORES = f"{sql.documents(min_user=100)}, {sql.TERM_OCCURRENCES}, {sql.weights()}, {sql.SCORES}"
_NEIGHBOURS = sql.first(5, "id", "round(score, 9) DESC, other_id")

PAIRS_ACROSS_SIDES = """
SELECT a.side AS side_a, a.id AS id_a, b.side AS side_b, b.id AS id_b, sum(a.unit_weight * b.unit_weight) AS score
FROM units a JOIN units b USING (word) WHERE a.side > b.side OR a.side = b.side AND a.id < b.id GROUP BY ALL"""

ALL_PAIRS_COSINE_SQL = sql.build_query(
    sql.documents(min_user=100, min_business=1000),
    sql.TERM_OCCURRENCES,
    sql.weights(),
    PAIRS_ACROSS_SIDES,
)

USER_RESTAURANT_COSINE_SQL = sql.build_query(
    _ACTIVE_USER_SCORES, "SELECT * FROM scores"
)

BEST_MATCH_BY_INDEX_SQL = sql.build_query(
    _ACTIVE_USER_SCORES,
    sql.BEST_MATCHES,
    sql.PROFILE_INDEX,
    """SELECT u.idx AS user_idx, b.idx AS business_idx, best.* FROM best
    JOIN numbered u ON u.side = 'user' AND u.id = user_id
    JOIN numbered b ON b.side = 'business' AND b.id = business_id""",
)

SIMILAR_RESTAURANTS_SQL = sql.build_query(
    sql.VECTORS,
    _same_side_pairs("business"),
    "names AS (SELECT business_id AS other_id, min(name) AS other_name FROM businesses GROUP BY ALL)",
    f"""SELECT id AS business_id, {sql.RANK}, other_id, other_name, score
    FROM pairs JOIN names USING (other_id) {_NEIGHBOURS}""",
)

SIMILAR_USERS_SQL = sql.build_query(
    sql.VECTORS,
    _same_side_pairs("user", min_reviews=100),
    f"SELECT id AS user_id, {sql.RANK}, other_id, score FROM pairs {_NEIGHBOURS}",
)

SIMILAR_RESTAURANT_PAIRS_SQL = sql.build_query(
    sql.VECTORS,
    _same_side_pairs("business"),
    "SELECT id AS id_a, other_id AS id_b, score FROM pairs WHERE id < other_id AND round(score, 9) >= 0.8",
)

RESTAURANT_SIMILARITY_GROUPS_SQL = sql.build_query(
    sql.VECTORS,
    _same_side_pairs("business"),
    "links AS MATERIALIZED (SELECT id AS via, other_id FROM pairs WHERE round(score, 9) >= 0.8)",
    """reached AS (
        SELECT id, id AS via FROM docs WHERE side = 'business'
        UNION SELECT id, other_id FROM reached JOIN links USING (via))""",
    """SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT id AS business_id, min(via) AS group_id FROM reached GROUP BY id)""",
)

ALSO_LIKED_RESTAURANTS_SQL = sql.build_query(
    f"""fans AS (
        SELECT *, count(*) OVER (PARTITION BY business_id) AS n
        FROM (SELECT DISTINCT business_id, user_id FROM reviews WHERE {sql.IS_LIKED} AND {sql.IS_RESTAURANT}))""",
    """overlap AS (
        SELECT a.business_id, b.business_id AS other_id, count(*) AS n_shared, count(*) / sqrt(a.n * b.n) AS score
        FROM fans a JOIN fans b USING (user_id) WHERE a.business_id <> b.business_id
        GROUP BY a.business_id, b.business_id, a.n, b.n)""",
    f"""SELECT business_id, {sql.RANK}, other_id, n_shared, score FROM overlap
    {sql.first(5, "business_id", "round(score, 9) DESC, other_id")}""",
)
