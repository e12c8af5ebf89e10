"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import hashlib
import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platewise.llm.queries import find_secrets
from platewise.llm.randomness import (
    ALPHABETS,
    infer_alphabet,
    p_values,
    randomness_p_value,
    normalize_token,
)
from platewise.llm.secret_scan import (
    FAILED_SURPRISAL,
    fit_thresholds,
    redact_secrets,
    scan_secrets,
    surprisal_threshold,
)
from tests.comparing import physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    documents,
    generate_text,
    with_conflicting_columns,
)

HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text: str | None, with_names: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(seed: int, encoding: str, length: int) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def test_known_patterns_match_reference_regex_search(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"😋 token = \"{HEX}\" é API_KEY:'abc.def' Password=short ſecret=unicode passwd\t=tabbed",
        "token=token = swallowed, secret: secret=nested",
        f"AKIA{'A' * 15} xAKIAAKIA{'7' * 16}q {HEX[:23]} {HEX[:24]} {HEX.upper()}",
        f"apikey={HEX} é " * 300,
    ]
    scanned_df = scan_secrets(with_conflicting_columns(documents(spark, texts)))
    actual = [
        [tuple(span) for span in spans if span.kind != "random"]
        for spans in collect_in_id_order(scanned_df, "secrets")
    ]
    assert actual == [reference_secret_spans(text) for text in texts]
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(scanned_df))


def test_infers_smallest_matching_alphabet(spark):
    tokens = {
        "00ff": "hex",
        "00FF": "hex",
        "mz27": "base32",
        "MZ19": "base36",
        "aF09": "base62",
        "a-B_": "base64",
    }
    inferred_df = documents(spark, list(tokens)).withColumn(
        "alphabet", infer_alphabet(normalize_token(F.col("text")))
    )
    assert collect_in_id_order(inferred_df, "alphabet") == [
        ALPHABETS[name] for name in tokens.values()
    ]


@pytest.mark.parametrize("encoding", ["hex", "base26", "base36", "base64"])
def test_random_tokens_get_roughly_uniform_p_values(spark, encoding):
    tokens_df = documents(
        spark, [random_token(seed, encoding, 40) for seed in range(600)]
    )
    p = np.array(
        collect_in_id_order(
            tokens_df.withColumn(
                "p", randomness_p_value(F.col("text"), F.lit(ALPHABETS[encoding]))
            ),
            "p",
        )
    )
    assert np.mean(p < 0.001) < 0.02
    assert [np.mean(p < level) for level in (0.1, 0.5, 0.9)] == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.08
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = [
        "8302917465" * 5,
        "0A0F" * 4 + "1" * 30,
        "081929A3B4C5D6E7F" * 3,
        "".join(sorted(ALPHABETS["hex"] * 3)),
    ]
    p_values_df = documents(spark, tokens).withColumn(
        "p", p_values(F.col("text"), F.lit(ALPHABETS["hex"]))
    )
    assert all(
        p[test_index] < 0.001
        for test_index, p in enumerate(collect_in_id_order(p_values_df, "p"))
    )


def test_detects_random_keys_but_not_identifiers(spark):
    keys = [
        random_token(seed, ("base32", "base62", "base64")[seed % 3], 32 + seed % 20)
        for seed in range(150)
    ]
    words = [re.findall("[a-z]+", generate_text(seed, 5)) for seed in range(300)]
    identifiers = [
        f"{''.join(map(str.title, parts))}{seed}" for seed, parts in enumerate(words)
    ]
    texts = [
        f"{generate_text(seed, 60)} {token} end"
        for seed, token in enumerate(keys + identifiers)
    ]
    spans_by_doc = collect_in_id_order(scan_secrets(documents(spark, texts)), "secrets")
    detected = {
        text[span.start : span.end]
        for text, spans in zip(texts, spans_by_doc)
        for span in spans
    }
    assert len(detected & set(keys)) >= 0.93 * len(keys)
    assert len(detected - set(keys)) <= 0.07 * len(detected)


@pytest.mark.parametrize(
    "name, encoding",
    [("addEventListener", "base62"), ("org/licenses/LICENSE-2", "base64")],
)
def test_frequent_identifier_does_not_suppress_key_detection(spark, name, encoding):
    keys = [random_token(seed, encoding, 24) for seed in range(100)]
    texts = [
        f"{generate_text(seed, 30)} {token} end"
        for seed, token in enumerate(keys + [name] * 2000 + [""] * 3900)
    ]
    spans_by_doc = collect_in_id_order(scan_secrets(documents(spark, texts)), "secrets")
    detected = {
        text[span.start : span.end]
        for text, spans in zip(texts, spans_by_doc)
        for span in spans
    }
    assert detected <= set(keys) and len(detected) >= 97


def test_duplicate_documents_do_not_change_thresholds(spark):
    key_texts = [
        f"{generate_text(seed, 30)} {random_token(seed, 'base62', 24)}"
        for seed in range(100)
    ]
    unique_df, duplicated_df = (
        documents(spark, key_texts + ["addEventListener"] * copies)
        for copies in (1, 2000)
    )
    assert fit_thresholds(unique_df) == fit_thresholds(duplicated_df.repartition(5))


def long_word(seed: int) -> str:
    return "".join(re.findall("[a-z]", generate_text(seed, 15)))[: 16 + seed % 6]


@pytest.mark.parametrize(
    "letters, length",
    [(ascii_uppercase, 16), (ascii_uppercase, 64), (ascii_lowercase, 24)],
)
def test_detects_single_case_alphabetic_keys_among_long_words(spark, letters, length):
    keys = [
        "".join(random.Random(seed).choices(letters, k=length)) for seed in range(100)
    ]
    tokens = keys + [long_word(seed) for seed in range(300)]
    texts = [
        f"{generate_text(seed, 60)} {('', 'key_')[seed % 2]}{token} end"
        for seed, token in enumerate(tokens)
    ]
    spans_by_doc = collect_in_id_order(scan_secrets(documents(spark, texts)), "secrets")
    detected = {
        text[span.start : span.end]
        for text, spans in zip(texts, spans_by_doc)
        for span in spans
    }
    assert len(detected & set(keys)) >= 0.93 * len(keys)
    assert len(detected - set(keys)) <= 0.07 * len(detected)


def test_redacts_isolated_alphabetic_key(spark):
    texts = [
        f"use {random_token(1, 'base26', 16)} here",
        random_token(2, "base26", 40).lower(),
    ]
    assert collect_in_id_order(
        redact_secrets(documents(spark, texts), "#"), "text"
    ) == ["use # here", "#"]


def test_long_words_are_not_flagged_as_secrets(spark):
    words = [
        *map(long_word, range(300)),
        "internationalization",
        "responsibilities",
        "a" * 16,
        "z" * 40,
    ]
    texts = [
        f"{generate_text(seed, 60)} {word} {word.upper()}"
        for seed, word in enumerate(words)
    ]
    assert not any(
        collect_in_id_order(scan_secrets(documents(spark, texts)), "secrets")
    )


def test_threshold_tightens_to_limit_false_positives():
    def build_histogram(passing_counts: dict[int, int], n_failed: int) -> list[int]:
        return [
            passing_counts.get(surprisal, 0) for surprisal in range(FAILED_SURPRISAL)
        ] + [n_failed]

    assert (
        surprisal_threshold(
            build_histogram({2: 100}, 999), build_histogram({}, 1000), 0.05
        )
        == FAILED_SURPRISAL - 1
    )
    assert (
        surprisal_threshold(
            build_histogram({2: 100, 20: 50}, 999),
            build_histogram({2: 1, 20: 50}, 1000),
            0.05,
        )
        == 19
    )
    assert (
        surprisal_threshold(
            build_histogram({0: 50}, 999), build_histogram({0: 50}, 1000), 0.05
        )
        == -1
    )


def test_fits_one_threshold_per_encoding_and_length_bucket(spark):
    tokens = [
        random_token(1, "hex", 20),
        random_token(2, "hex", 28),
        random_token(3, "hex", 70),
        "aB3" * 7,
    ]
    assert len(fit_thresholds(documents(spark, tokens))) == 3


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [
        None,
        "",
        "clean text",
        f'é token = "{HEX}" and {HEX}',
        f"{HEX} secret=x{HEX}zz.",
        "clean text",
    ]
    expected = [
        None,
        "",
        "clean text",
        'é token = "#" and #',
        "# secret=#",
        "clean text",
    ]
    ids = [1, None, 2, 3, 3, 2]
    redacted_df = redact_secrets(documents(spark, texts, ids), "#")
    assert rows(redacted_df, "doc_id", "text") == rows(documents(spark, expected, ids))


def test_empty_table(spark):
    assert rows(redact_secrets(documents(spark, []))) == []


def test_query_assignment_span_includes_variable_name(spark, tmp_path):
    texts = [f'😋 Token = "{HEX}" password=short', None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    digests = [
        hashlib.sha256(serialized_spans).hexdigest()
        for serialized_spans in (b"assign:2:51,hex:11:51", b"")
    ]
    assert (
        collect_in_id_order(find_secrets(spark, str(tmp_path)), "base_sha256")
        == digests
    )


def test_query_matches_reference_on_sample_data(spark, sample_folder):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").sort_by("doc_id")
    spans_by_doc = [
        reference_secret_spans(text, with_names=True)
        for text in docs["text"].to_pylist()
    ]
    serialized_spans = [
        ",".join(":".join(map(str, span)) for span in spans) for spans in spans_by_doc
    ]
    result = find_secrets(spark, sample_folder).toArrow().sort_by("doc_id").to_pydict()
    assert result["base_sha256"] == [
        hashlib.sha256(line.encode()).hexdigest() for line in serialized_spans
    ]
    assert result["n_hex"] == [
        sum(kind == "hex" for kind, *_ in spans) for spans in spans_by_doc
    ]
    assert [bool(line) for line in result["spans"]] == [
        bool(line) for line in serialized_spans
    ]
    assert sum(result["n_random"]) >= 0.8 * sum(result["n_hex"]) > 0
