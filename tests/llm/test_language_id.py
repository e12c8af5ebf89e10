import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.llm import language_id
from platewise.llm.language_id import (
    cross_entropies,
    fit_languages,
    identify_language,
    is_recognized,
    build_suffix_automaton,
)
from platewise.llm.queries import predict_languages
from platewise.llm.tables import read_documents
from tests.comparing import rows, table
from tests.llm.corpus import (
    SYLLABLES,
    collect_in_id_order,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_TEXTS = [
    (generate_text(seed, 150, lang), lang)
    for lang in SYLLABLES
    for seed in range(20 if lang == "en" else 4)
]


def make_labelled_df(spark, pairs):
    return table(spark, "text string, lang string", *pairs)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def test_automaton_parsing_matches_naive_substring_search():
    rng = random.Random(3)
    reference = "".join(rng.choices("aab ", k=700)).encode()
    texts = [
        "".join(rng.choices("aAbbc, é", k=length))
        for length in (1, 2, 40, 255, 256, 257, 900, 3000)
    ]
    expected, chunk_size = [], language_id.CHUNK_BYTES
    for text in texts:
        data = re.sub("[, ]+", " ", text.lower()).lstrip().encode()
        n_phrases = sum(
            count_greedy_phrases(data[start : start + chunk_size], reference)
            for start in range(0, len(data), chunk_size)
        )
        expected.append(
            n_phrases
            * (math.log2(len(reference)) + language_id.PHRASE_BITS)
            / max(len(data), 1)
        )
    assert cross_entropies([build_suffix_automaton("x", reference)], pa.array(texts))[
        :, 0
    ] == pytest.approx(expected)


def test_identifies_unseen_texts_of_any_length(spark):
    train_df = make_labelled_df(
        spark, [*LABELLED_TEXTS, ("ok", "tiny"), (None, "en"), ("a", None)]
    )
    model = fit_languages(with_conflicting_columns(train_df))
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (8, 200, 20_000)]
    texts = [
        generate_text(99, n_words, lang).upper().replace("SS", "ß")
        for lang, n_words in cases
    ]
    mostly_german_text = (
        f"{generate_text(1, 300, 'en')} {generate_text(99, 2_000, 'de')}"
    )
    predictions = identify_language(
        with_conflicting_columns(documents(spark, [*texts, mostly_german_text])), model
    )
    assert collect_in_id_order(predictions, "lang_pred") == [
        *(lang for lang, _ in cases),
        "de",
    ]
    assert all(0 < score <= 1 for score in collect_in_id_order(predictions, "score"))
    assert predictions.filter(~is_recognized()).isEmpty()


def test_rejects_texts_without_a_known_language(spark):
    texts = [None, "", "12 + 3 = 15 😋", "这是另一种文字", "qzx jkq vvk xqj zzq"]
    predictions = identify_language(
        documents(spark, texts), fit_languages(make_labelled_df(spark, LABELLED_TEXTS))
    )
    assert rows(predictions.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    ]
    assert predictions.filter(is_recognized()).isEmpty()


def test_model_is_bounded_and_ignores_duplicates_and_row_order(spark):
    def fit(pairs):
        return fit_languages(
            make_labelled_df(spark, pairs), sample_docs=3, specimen_bytes=1_000
        )

    model = fit(LABELLED_TEXTS)
    assert model == fit(LABELLED_TEXTS[::-1] + LABELLED_TEXTS[:2] * 30)
    assert [automaton.lang for automaton in model] == sorted(SYLLABLES)
    assert all(800 < automaton.n_bytes <= 1_000 for automaton in model)
    with pytest.raises(ValueError, match="3 languages"):
        fit_languages(make_labelled_df(spark, LABELLED_TEXTS), max_languages=2)


@pytest.mark.parametrize("count", [1, 64, 100])
def test_bottom_k_keeps_smallest_distinct_draws_per_language(spark, count):
    rng = random.Random(5)
    draws = {
        "common": [rng.randrange(-(2**63), 2**63) for _ in range(5_000)],
        "rare": [2**63 - 1, 0, -1, -(2**63)],
    }
    draws_df = table(
        spark,
        "lang string, draw bigint",
        *[(lang, draw) for lang in draws for draw in draws[lang] * 2],
    )
    expected = [(lang, draw) for lang in draws for draw in sorted(draws[lang])[:count]]
    assert (
        rows(
            language_id._bottom_k_per_language(draws_df, count, max_languages=2),
            "lang",
            "draw",
        )
        == expected
    )


def test_ties_duplicate_rows_and_empty_tables(spark):
    docs = documents(spark, ["same words"] * 3, [None, 1, 1])
    tied_model = fit_languages(
        make_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    )
    assert (
        rows(identify_language(docs, tied_model), "lang_pred", "score")
        == [("a", 0.0)] * 3
    )
    assert (
        rows(
            identify_language(docs, fit_languages(make_labelled_df(spark, []))),
            "lang_pred",
        )
        == [("und",)] * 3
    )
    assert rows(identify_language(documents(spark, []), tied_model)) == []


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    held_out = predict_languages(spark, sample_folder).filter("held_out")
    eval_df = held_out.join(read_documents(spark, sample_folder), "doc_id")
    n, accuracy = eval_df.agg(
        F.count("*"), F.expr("avg(int(lang = lang_pred))")
    ).first()
    assert n > 200 and accuracy >= 0.98
