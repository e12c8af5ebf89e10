"""Secret detection and redaction using only native Spark expressions.

Three regexes match known secret formats. Any other long token that could be a key goes through the tests
in the ``randomness`` module. Short tokens can pass by chance, so a threshold is fitted per encoding and
length to control the false discovery rate. That rate is estimated from decoys (Elias and Gygi 2007):
tokens of the same length and encoding, generated from the document's own prose.
Many long words also pass the tests, so single-case alphabetic tokens are rejected if their bigrams
resemble those of the corpus's words.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.expressions import let, find_match_spans
from platewise.llm.letter_pairs import fit_bigram_log_odds, is_word_like
from platewise.llm.randomness import (
    ALPHABETS,
    infer_alphabet,
    randomness_p_value,
    normalize_token,
)
from platewise.llm.rows import text_or_empty

SECRET_KINDS = ("assign", "access", "hex", "random")

# Known formats: a value assigned to a credential-like name, an access key id, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
MIN_VALUE_LENGTH = 6

# Candidates are 16+ key characters with a digit or a lower-to-upper case transition, or 16+ single-case letters.
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_PATTERN = rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{16}})(?={_KEY_CHAR}*?(?:[0-9]|[a-z][A-Z])){_KEY_CHAR}++"
_SINGLE_CASE_PATTERN = "(?<![A-Za-z])(?:[A-Z]{16,}+|[a-z]{16,}+)(?![A-Za-z])"
CANDIDATE_PATTERN = f"{_MIXED_PATTERN}|{_SINGLE_CASE_PATTERN}"

# Standalone words that are too short to be a key.
_WORD_PATTERN = f"(?<!{_KEY_CHAR})[A-Za-z]{{2,15}}+(?!{_KEY_CHAR})"

# A token's surprisal is -10 log10 of its p-value. Tokens at or above this value fail the randomness tests.
FAILED_SURPRISAL = 30

_DECOYS_PER_TOKEN = 4


def _stratum(raw_token: Column, alphabet: Column) -> Column:
    """Return the stratum id. Tokens with the same encoding and power-of-two length bucket share a threshold.

    Single-case alphabetic tokens get separate strata per case, so long words don't tighten other thresholds.
    """
    case = (
        F.when(raw_token.rlike(r"\A[A-Z]+\z"), 1)
        .when(raw_token.rlike(r"\A[a-z]+\z"), 2)
        .otherwise(0)
    )
    return (
        case * 10_000 + F.length(alphabet) * 100 + F.length(F.bin(F.length(raw_token)))
    ).cast("int")


def _with_normalized_token(
    raw_token: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the normalized token and its inferred alphabet."""
    return let(
        normalize_token(raw_token),
        lambda token: let(infer_alphabet(token), lambda chars: func(token, chars)),
    )


def _surprisal(
    token: Column, alphabet: Column, bigram_log_odds: Sequence[float]
) -> Column:
    score = F.least(
        -10 * F.log10(F.greatest(randomness_p_value(token, alphabet), F.lit(1e-9))),
        F.lit(FAILED_SURPRISAL),
    ).cast("int")
    is_word = F.when(
        alphabet == ALPHABETS["base26"], is_word_like(token, bigram_log_odds)
    )
    return F.when(is_word, FAILED_SURPRISAL).otherwise(score)


def _make_decoy(token: Column, alphabet: Column, prose: Column, seed: Column) -> Column:
    """Build a decoy from prose in the token's encoding. Like an identifier, it ends with the token's digits and symbols."""
    start = F.pmod(F.hash(token, seed), F.length(prose) - F.length(token) + 1) + 1
    letters = F.substring(prose, start, F.length(token)).cast("string")
    suffix = F.regexp_replace(token, "[A-Za-z]", "")
    encoded = (
        F.when(alphabet == ALPHABETS["hex"], F.hex(letters))
        .when(alphabet.contains("a"), F.concat(letters, suffix))
        .otherwise(F.concat(F.upper(letters), suffix))
    )
    return F.right(encoded, F.length(token))


def _with_decoys(text: Column, tokens: Column) -> Column:
    """Return ``(token, decoys)`` for each token. The decoys are null if the text has too little prose."""

    def attach_decoys(raw_token: Column, prose: Column) -> Column:
        def make_decoys(token: Column, alphabet: Column) -> Column:
            seeds = F.sequence(F.lit(1), F.lit(_DECOYS_PER_TOKEN))
            return F.transform(
                seeds, lambda seed: _make_decoy(token, alphabet, prose, seed)
            )

        decoys = F.when(
            F.length(prose) >= F.length(raw_token),
            _with_normalized_token(raw_token, make_decoys),
        )
        return F.struct(raw_token.alias("token"), decoys.alias("decoys"))

    def attach_all_decoys(prose: Column) -> Column:
        return F.transform(tokens, lambda raw_token: attach_decoys(raw_token, prose))

    camel_case = F.replace(
        F.initcap(F.regexp_replace(text, f"{CANDIDATE_PATTERN}|[^A-Za-z]", " ")),
        F.lit(" "),
    )
    return F.when(F.size(tokens) > 0, let(camel_case.cast("binary"), attach_all_decoys))


def _distinct_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with the ``decoys`` of one document, chosen by hash among those that have any."""
    tokens = F.array_distinct(F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0))
    candidates = docs.select(
        F.inline_outer(
            let(tokens, lambda doc_tokens: _with_decoys(F.col("text"), doc_tokens))
        )
    )
    decoy_hash = F.when(F.col("decoys").isNotNull(), F.xxhash64("decoys"))
    return (
        candidates.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(F.min_by("decoys", decoy_hash).alias("decoys"))
    )


def _score_trials(
    raw_token: Column, decoys: Column, bigram_log_odds: Sequence[float]
) -> Column:
    """Return the stratum, decoy flag and surprisal for a token and each of its decoys."""

    def score_all(token: Column, alphabet: Column) -> Column:
        def score_trial(candidate: Column, index: Column) -> Column:
            return F.struct(
                _stratum(raw_token, alphabet),
                index > 0,
                _surprisal(candidate, alphabet, bigram_log_odds),
            )

        return F.transform(
            F.concat(F.array(token), F.coalesce(decoys, F.array())), score_trial
        )

    return _with_normalized_token(raw_token, score_all)


def surprisal_threshold(
    token_counts: list[int], decoy_counts: list[int], max_fdr: float
) -> int:
    """Return the highest surprisal threshold with an estimated false discovery rate of at most ``max_fdr``, or -1.

    Both lists are histograms indexed by surprisal. Failed tokens are treated as non-secrets, and the decoys estimate
    how many non-secrets pass a threshold per failure. One extra failure is added to keep the estimate conservative.
    """
    decoy_weight = (token_counts[FAILED_SURPRISAL] + 1) / max(
        decoy_counts[FAILED_SURPRISAL], 1
    )
    cumulative = zip(
        range(FAILED_SURPRISAL), accumulate(token_counts), accumulate(decoy_counts)
    )
    return max(
        (
            threshold
            for threshold, n_tokens, n_decoys in cumulative
            if n_decoys * decoy_weight <= max_fdr * n_tokens
        ),
        default=-1,
    )


def fit_corpus_bigram_log_odds(docs: DataFrame) -> list[float]:
    """Run ``fit_bigram_log_odds`` on the word counts of all documents."""
    words = docs.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)).alias(
            "word"
        )
    )
    word_counts = words.filter("word IS NOT NULL").groupBy("word").count()
    return fit_bigram_log_odds(
        word_counts.withColumn(
            "word", F.translate("word", ascii_lowercase, ascii_uppercase)
        )
    )


def fit_thresholds(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    bigram_log_odds: Sequence[float] | None = None,
) -> dict[int, int]:
    """Fit a ``surprisal_threshold`` per stratum on all documents. Only a histogram is collected to the driver.

    Each distinct token counts as one trial, since its duplicates carry no information about other tokens.
    The rate therefore applies to distinct detected tokens. ``bigram_log_odds`` are fitted on ``docs`` unless given.
    """
    bigram_log_odds = bigram_log_odds or fit_corpus_bigram_log_odds(docs)
    trials = _distinct_tokens(docs).select(
        F.inline_outer(_score_trials(F.col("token"), F.col("decoys"), bigram_log_odds))
    )
    trial_counts = (
        trials.toDF("stratum", "decoy", "surprise")
        .groupBy("stratum", "decoy", "surprise")
        .count()
    )
    histograms = defaultdict(
        lambda: ([0] * (FAILED_SURPRISAL + 1), [0] * (FAILED_SURPRISAL + 1))
    )
    for stratum, is_decoy, surprisal, n in trial_counts.collect():
        histograms[stratum][is_decoy][surprisal] = n
    return {
        stratum: surprisal_threshold(*counts, false_discovery_rate)
        for stratum, counts in histograms.items()
    }


def secret_spans(
    text: Column,
    thresholds: Mapping[int, int],
    bigram_log_odds: Sequence[float],
    with_names: bool = False,
) -> Column:
    """Return ``(kind, start, end)`` spans in code points, sorted by start and then in ``SECRET_KINDS`` order.

    An assignment's span covers only its value, or the full match including the name if ``with_names`` is set.
    """
    threshold_map = F.map_from_arrays(
        *(
            F.lit(list(part)).cast("array<int>")
            for part in (thresholds, thresholds.values())
        )
    )

    def is_random(span: Column) -> Column:
        def passes_threshold(token: Column, alphabet: Column) -> Column:
            threshold = F.coalesce(
                threshold_map[_stratum(span["match"], alphabet)],
                F.lit(FAILED_SURPRISAL - 1),
            )
            return _surprisal(token, alphabet, bigram_log_odds) <= threshold

        return _with_normalized_token(span["match"], passes_threshold)

    def value_length(span: Column) -> Column:
        return F.length(F.regexp_extract(span["match"], ASSIGNMENT_PATTERN, 2))

    def trim_to_value(span: Column) -> Column:
        return span.withField("start", span["end"] - value_length(span))

    def with_kind_index(spans: Column, kind: int) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"]
            ),
        )

    def with_kind_name(span: Column) -> Column:
        return F.struct(
            F.lit(list(SECRET_KINDS))[span["kind"]].alias("kind"),
            span["start"],
            span["end"],
        )

    assignments = F.filter(
        find_match_spans(text, ASSIGNMENT_PATTERN),
        lambda span: value_length(span) >= MIN_VALUE_LENGTH,
    )
    spans_by_kind = (
        assignments if with_names else F.transform(assignments, trim_to_value),
        find_match_spans(text, ACCESS_KEY_PATTERN),
        find_match_spans(text, HEX_PATTERN),
        F.filter(find_match_spans(text, CANDIDATE_PATTERN), is_random),
    )
    return F.transform(
        F.sort_array(
            F.concat(
                *(
                    with_kind_index(spans, kind)
                    for kind, spans in enumerate(spans_by_kind)
                )
            )
        ),
        with_kind_name,
    )


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, with_names: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``secret_spans`` of each text, using thresholds fitted on all of ``docs``.

    Spans of different kinds may overlap, and known-format matches never depend on the randomness tests.
    Null or empty texts have no spans. Duplicate rows are each scanned.
    """
    bigram_log_odds = fit_corpus_bigram_log_odds(docs)
    thresholds = fit_thresholds(docs, false_discovery_rate, bigram_log_odds)
    return docs.withColumn(
        "secrets",
        secret_spans(text_or_empty(), thresholds, bigram_log_odds, with_names),
    )


def redact_spans(text: Column, spans: Column, mask: str = "<SECRET>") -> Column:
    """Replace each group of overlapping spans with a single ``mask``. ``spans`` must be sorted by start."""

    def mask_span(acc: Column, span: Column) -> Column:
        prefix = F.substring(
            text,
            (acc["done"] + 1).cast("int"),
            (span["start"] - acc["done"]).cast("int"),
        )
        chunk = F.when(
            span["start"] >= acc["done"], F.concat(prefix, F.lit(mask))
        ).otherwise("")
        offset = F.greatest(acc["done"], span["end"])
        return F.struct(
            F.concat(acc["text"], chunk).alias("text"), offset.alias("done")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, (acc["done"] + 1).cast("int")))

    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("done")),
        mask_span,
        append_remainder,
    )


def redact_secrets(
    docs: DataFrame, mask: str = "<SECRET>", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Run ``scan_secrets`` and mask every secret in ``text``. A null text stays null."""
    return scan_secrets(docs, false_discovery_rate).withColumn(
        "text", redact_spans(F.col("text"), F.col("secrets"), mask)
    )
