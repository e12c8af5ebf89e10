"""DuckDB SQL equivalents of the queries in ``vectors``."""

from platewise.plans import sql_parts as sql

HASHED_TERM_FREQUENCY_SQL = sql.build_query(
    sql.DOCUMENTS,
    sql.TERM_OCCURRENCES,
    sql.hashes("uses", "word"),
    "SELECT side, id, hash % 1048576 AS bucket, count(*) AS tf FROM uses JOIN hashes ON term = word GROUP BY ALL",
)

HASH_COLLISIONS_SQL = sql.build_query(
    sql.REVIEW_VOCABULARY,
    sql.hashes("vocabulary", "word"),
    "widths AS (SELECT unnest(range(10, 21, 2)) AS bits)",
    """buckets AS (
        SELECT bits, hash % (1 << bits) AS bucket, count(*) AS words, sum(n) AS n
        FROM widths, vocabulary JOIN hashes ON term = word GROUP BY ALL)""",
    """SELECT bits, count(bucket) AS n_buckets, coalesce(sum(words) FILTER (words > 1), 0)::BIGINT AS n_colliding,
           coalesce(sum(n) FILTER (words > 1), 0)::BIGINT AS n_occurrences, coalesce(max(words), 0) AS max_words
    FROM widths LEFT JOIN buckets USING (bits) GROUP BY bits""",
)

FIT_IDF_SQL = sql.build_query(
    sql.VECTORS, "SELECT scope AS side, word, n_profiles, df, idf_plain, idf FROM idf"
)

TFIDF_WEIGHTS_SQL = sql.build_query(sql.VECTORS, "SELECT * FROM units")

INDEX_PROFILES_SQL = sql.build_query(
    sql.DOCUMENTS, sql.PROFILE_INDEX, "SELECT * FROM numbered"
)

TRANSPOSE_TERM_MATRIX_SQL = sql.build_query(
    sql.VECTORS,
    sql.PROFILE_INDEX,
    """SELECT word, count(*) AS n, list(idx ORDER BY idx) AS positions, list(weight ORDER BY idx) AS weights
    FROM weights JOIN numbered USING (side, id) GROUP BY word""",
)

RESTAURANT_KEYWORDS_SQL = sql.build_query(
    sql.VECTORS,
    f"""SELECT id AS business_id, {sql.RANK}, word, tf, weight FROM weights WHERE side = 'business'
    {sql.first(10, "id", "round(weight, 9) DESC, word")}""",
)
