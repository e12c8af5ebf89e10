"""Building blocks of the DuckDB SQL that the queries are tested against.

They favour the plainest statement of a result over speed: pairs come from a join on the word, and
spelling from comparing words outright.
"""

import math
from collections.abc import Mapping

from platewise.operators.stemming import DERIVATIONS, DOUBLE_SUFFIXES, ENDINGS, PLURALS


def build_query(*parts: str) -> str:
    """Common table expressions followed by the final ``SELECT``."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^ \t\n\r\f]+')"


def words(text: str) -> str:
    normalized = f"[lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) FOR token IN {tokens(text)}]"
    return f"[word FOR word IN {normalized} IF word <> '']"


def whole_number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN ({text})::BIGINT END"


def sample_draw_count(key: str, seed: int) -> str:
    """How often a 10% sample with replacement draws the key."""
    position = f"('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296"
    cumulative = [
        sum(math.exp(-0.1) * 0.1**i / math.factorial(i) for i in range(k + 1))
        for k in range(8)
    ]
    return f"len([p FOR p IN {cumulative}::DOUBLE[] IF p <= {position}])"


def first(n: int, per: str, order: str) -> str:
    """The end of a ``SELECT`` that keeps each group's first rows; ``PLACE`` numbers them."""
    return f"WINDOW ranking AS (PARTITION BY {per} ORDER BY {order}) QUALIFY row_number() OVER ranking <= {n}"


def is_restaurant(businesses: str) -> str:
    return f"""business_id IN (
        SELECT business_id FROM {businesses} WHERE is_open = '1' AND contains(categories, 'Restaurant'))"""


RANK = "row_number() OVER ranking AS place"
BUSINESS_RANK_ORDER = "round(score, 9) DESC, business_id"

STARS = r"(CASE WHEN regexp_full_match(trim(stars, ' '), '[0-9]+(\.[0-9]+)?') THEN trim(stars, ' ')::DOUBLE END)"
IS_POSITIVE = f"coalesce({STARS} > 3, false)"
IS_LIKED = f"({IS_POSITIVE} AND user_id IS NOT NULL)"
IS_RESTAURANT = is_restaurant("businesses")
STOP_WORDS = f"(SELECT unnest({words('word')}) FROM stop_words)"

DISTINCT_REVIEWS = "once AS (SELECT DISTINCT * FROM reviews)"
REVIEW_VOCABULARY = f"""vocabulary AS (
    SELECT word, count(*) AS n FROM (SELECT unnest({words("text")}) AS word FROM reviews) GROUP BY word)"""


def documents(
    source: str = "reviews",
    min_user: int = 1,
    min_business: int = 1,
    businesses: str = "businesses",
) -> str:
    """``docs(side, id, text)``: the reviews of every profile that has enough of them."""
    return f"""docs AS (
        SELECT 'user' AS side, user_id AS id, text FROM {source} WHERE {IS_LIKED}
        QUALIFY count(*) OVER (PARTITION BY user_id) >= {min_user}
        UNION ALL
        SELECT 'business', business_id, text FROM {source} WHERE {is_restaurant(businesses)}
        QUALIFY count(*) OVER (PARTITION BY business_id) >= {min_business})"""


DOCUMENTS = documents()
TERM_OCCURRENCES = (
    f"uses AS (SELECT side, id, unnest({words('text')}) AS word FROM docs)"
)
PROFILE_INDEX = """numbered AS (
    SELECT side, id, row_number() OVER (ORDER BY side DESC, id) - 1 AS idx FROM (SELECT DISTINCT side, id FROM docs))"""


def weights(uses: str = "uses", scope: str = "side", keep: str = "true") -> str:
    """``counts``, ``idf``, ``weights`` and ``units``, with one IDF model for each value of ``scope``."""
    return f"""
    counts AS (SELECT {scope} AS scope, side, id, word, count(*) AS tf FROM {uses} GROUP BY ALL),
    sizes AS (SELECT {scope} AS scope, count(DISTINCT (side, id)) AS n_profiles FROM docs GROUP BY ALL),
    idf AS (
        SELECT scope, word, n_profiles, count(*) AS df, ln((n_profiles + 1) / (count(*) + 1)) AS idf_plain,
               if(count(*) < 2, 0, idf_plain) AS idf
        FROM counts JOIN sizes USING (scope) GROUP BY scope, word, n_profiles),
    weights AS (
        SELECT side, id, word, tf, tf * idf AS weight
        FROM counts JOIN idf USING (scope, word) WHERE idf > 0 AND {keep}),
    units AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY side, id)) AS unit_weight FROM weights)"""


VECTORS = f"{DOCUMENTS}, {TERM_OCCURRENCES}, {weights()}"

SCORES = """scores AS (
    SELECT u.id AS user_id, b.id AS business_id, count(*) AS n_shared, sum(u.unit_weight * b.unit_weight) AS score
    FROM units u JOIN units b USING (word) WHERE u.side = 'user' AND b.side = 'business' GROUP BY ALL)"""

BEST_MATCHES = f"best AS (SELECT user_id, business_id, score FROM scores {first(1, 'user_id', BUSINESS_RANK_ORDER)})"

KNOWN_WORDS = f"""known AS (
    SELECT word, sum(n)::BIGINT AS freq, min(n) = 0 AS listed FROM (
        SELECT unnest({words("line")}) AS word, 1 AS n FROM corpus_lines
        UNION ALL SELECT unnest({words("word")}), 0 FROM word_list)
    GROUP BY word)"""

# Two edits change at most four bits of the set of letters used, which spares most comparisons.
_LETTER_BITMASK = "list_aggregate([1 << (ascii(letter) - 97) FOR letter IN string_split(word, '')], 'bit_or') AS letters"

CORRECTIONS = f"""{KNOWN_WORDS},
    typos AS MATERIALIZED (
        SELECT word, {_LETTER_BITMASK} FROM vocabulary ANTI JOIN known USING (word) WHERE length(word) <= 30),
    targets AS MATERIALIZED (SELECT word AS target, freq, {_LETTER_BITMASK} FROM known),
    nearby AS MATERIALIZED (
        SELECT word, target, freq FROM typos JOIN targets ON bit_count(xor(typos.letters, targets.letters)) <= 4
        WHERE abs(length(word) - length(target)) <= 2),
    mended AS (
        SELECT word, target, damerau_levenshtein(word, target) AS distance FROM nearby WHERE distance <= 2
        {first(1, "word", "distance, freq DESC, target")}),
    corrections AS (
        SELECT vocabulary.*, coalesce(target, word) AS corrected, distance
        FROM vocabulary LEFT JOIN mended USING (word))"""


def _consonant_vowel_pattern(text: str) -> str:
    """The text as ``c`` for each consonant and ``v`` for each vowel."""
    plain = f"regexp_replace(regexp_replace({text}, '[^aeiouy]', 'c', 'g'), '[aeiou]', 'v', 'g')"
    return f"replace(regexp_replace(regexp_replace({plain}, '^y', 'c'), '([cy])y', 'cv', 'g'), 'y', 'c')"


def _porter_measure(text: str) -> str:
    return f"len(regexp_extract_all({_consonant_vowel_pattern(text)}, 'vc'))"


def _ends_with_cvc(text: str) -> str:
    return f"(suffix({_consonant_vowel_pattern(text)}, 'cvc') AND right({text}, 1) NOT IN ('w', 'x', 'y'))"


def _suffix_step(source: str, rules: Mapping[str, str], condition: str) -> str:
    longest = " ".join(
        f"WHEN suffix(stem, '{old}') THEN '{old}'"
        for old in sorted(rules, key=len, reverse=True)
    )
    replacement = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in rules.items())
    return f"""(
        SELECT form, coalesce(CASE WHEN {condition} THEN base || CASE old {replacement} END END, stem) AS stem,
               coalesce({condition} AND old IN ('ed', 'ing'), false) AS stripped
        FROM (SELECT *, CASE {longest} END AS old, left(stem, -length(old)) AS base FROM {source}))"""


def stems(source: str, column: str) -> str:
    """``stems(form, stem)`` for the distinct values of a column."""
    step = _suffix_step(
        f"(SELECT DISTINCT {column} AS form, {column} AS stem FROM {source})",
        PLURALS,
        "true",
    )
    has_vowel = f"contains({_consonant_vowel_pattern('base')}, 'v')"
    measure = _porter_measure("base")
    step = _suffix_step(
        step,
        {"eed": "ee", "ed": "", "ing": ""},
        f"if(old = 'eed', {measure} > 0, {has_vowel})",
    )
    step = f"""(SELECT form, CASE
        WHEN NOT stripped THEN stem
        WHEN right(stem, 2) IN ('at', 'bl', 'iz') THEN stem || 'e'
        WHEN stem[-1] = stem[-2] AND suffix({_consonant_vowel_pattern("stem")}, 'c') AND stem[-1] NOT IN ('l', 's', 'z')
            THEN left(stem, -1)
        WHEN {_porter_measure("stem")} = 1 AND {_ends_with_cvc("stem")} THEN stem || 'e'
        ELSE stem END AS stem FROM {step})"""
    step = _suffix_step(step, {"y": "i"}, has_vowel)
    step = _suffix_step(step, DOUBLE_SUFFIXES, f"{measure} > 0")
    step = _suffix_step(step, DERIVATIONS, f"{measure} > 0")
    step = _suffix_step(
        step, ENDINGS, f"{measure} > 1 AND (old <> 'ion' OR base[-1] IN ('s', 't'))"
    )
    step = _suffix_step(
        step,
        {"e": ""},
        f"({measure} > 1 OR {measure} = 1 AND NOT {_ends_with_cvc('base')})",
    )
    step = _suffix_step(step, {"ll": "l"}, f"{_porter_measure('stem')} > 1")
    return f"stems AS MATERIALIZED (SELECT form, if(length(form) < 3, form, stem) AS stem FROM {step})"


LEXICON = f"""{REVIEW_VOCABULARY}, {CORRECTIONS}, {stems("corrections", "corrected")},
    lexicon AS (SELECT word, n, corrected, stem FROM corrections JOIN stems ON form = corrected)"""


def cleaned(name: str, source: str, key: str, text: str) -> str:
    """Per key of ``source``: its text's ``normalized``, ``corrected`` and ``stemmed`` words, and counts."""
    joined = ", ".join(
        f"coalesce(string_agg({value}, ' ' ORDER BY pos), '') AS {alias}"
        for value, alias in (
            ("word", "normalized"),
            ("corrected", "corrected"),
            ("stem", "stemmed"),
        )
    )
    return f"""{name} AS (
        SELECT {key}, {joined}, count(word) AS n_words, count(*) FILTER (word <> corrected) AS n_corrected
        FROM (SELECT {key}, unnest(list) AS word, generate_subscripts(list, 1) AS pos
              FROM (SELECT {key}, list_append({words(text)}, NULL) AS list FROM {source}))
        LEFT JOIN lexicon USING (word) GROUP BY {key})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % 4294967296)::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % 4294967296 | (({value}) >> {32 - bits}))"


def hashes(source: str, column: str) -> str:
    """``hashes(term, hash)``: the unsigned Murmur3 of the column's distinct ASCII values, seed 42."""
    block = " + ".join(f"{256**byte} * ascii(term[i + {byte}])" for byte in range(4))
    whole = f"[{block} FOR i IN range(1, length(term) - 2, 4)]"
    tail = (
        "[ascii(term[i]) FOR i IN range(length(term) // 4 * 4 + 1, length(term) + 1)]"
    )
    scrambled = _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
    )
    mixed = f"""list_reduce(
        list_prepend(42, [{scrambled} FOR block IN list_concat({whole}, {tail})]),
        lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296)"""
    return f"""hashes AS (
        SELECT term, xor({mixed}, length(term)) AS h1, {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
               {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3, xor(h3, h3 >> 16) AS hash
        FROM (SELECT DISTINCT {column} AS term FROM {source}))"""


_VALID_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
_PARSED_FIELDS = f"""CASE WHEN regexp_full_match(record, '{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*') THEN [
    nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(record || ',', '({_VALID_FIELD_PATTERN}),', 1)] END"""

REVIEW_RECORDS = rf"""
    review_pieces AS (
        SELECT file_id, received_at, unnest(list) AS record, generate_subscripts(list, 1) AS pos FROM (
            SELECT *, [piece FOR piece IN [regexp_replace(piece, '\r?\n\z', '') FOR piece IN
                regexp_extract_all(content, '{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*\n?')] IF piece <> ''] AS list
            FROM review_files)),
    review_records AS (
        SELECT *, {_PARSED_FIELDS} AS f, coalesce(len(f) = 6 AND {whole_number("f[1]")} IS NOT NULL, false) AS good
        FROM review_pieces WHERE pos > 1),
    delivered AS (
        SELECT file_id, received_at, pos, {whole_number("f[1]")} AS review_id, f[2] AS user_id, f[3] AS business_id,
               f[4] AS stars, f[5] AS text, f[6] AS posted_at
        FROM review_records WHERE good),
    latest AS (SELECT * FROM delivered {first(1, "review_id", "received_at DESC, file_id DESC, pos DESC")})"""

BUSINESS_LINES = rf"""
    business_pieces AS (
        SELECT file_id, received_at, unnest(list) AS record, generate_subscripts(list, 1) AS line_no
        FROM (SELECT *, string_split_regex(content, '\r?\n') AS list FROM business_files)),
    business_lines AS (
        SELECT file_id, received_at, line_no, good, g[1] AS business_id, g[2] AS name, g[3] AS city,
               g[4] AS is_open, g[5] AS categories
        FROM (SELECT *, {_PARSED_FIELDS} AS f, coalesce(len(f) = 5 AND f[1] IS NOT NULL, false) AS good, if(good, f, NULL) AS g
              FROM business_pieces WHERE line_no > 1 AND record <> ''))"""
