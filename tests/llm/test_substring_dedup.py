import random
import re

import pytest

from platewise.llm.substring_dedup import longest_repeats, remove_repeated_passages
from tests.comparing import rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    documents,
    generate_text,
    with_conflicting_columns,
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_substring_dedup(
    ids: list[int | None], texts: list[str | None], window: int
) -> list[list[str]]:
    words_by_doc = list(map(words, texts))
    ngrams_by_doc = [
        [tuple(doc_words[i : i + window]) for i in range(len(doc_words) - window + 1)]
        for doc_words in words_by_doc
    ]
    deduplicated = []
    for doc_id, doc_words, ngrams in zip(ids, words_by_doc, ngrams_by_doc):
        earlier_ngrams = {
            ngram
            for other_id, other_ngrams in zip(ids, ngrams_by_doc)
            if None not in (doc_id, other_id) and other_id < doc_id
            for ngram in other_ngrams
        }
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in earlier_ngrams
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(doc_words) if i not in removed_positions]
        )
    return deduplicated


@pytest.mark.parametrize(("window", "shortest"), [(50, 13), (12, 2), (8, 4), (7, 13)])
def test_dedup_matches_brute_force(huge, window, shortest):
    rng = random.Random(window)
    source_words, texts = words(generate_text(0, 1_500)), list(EDGE_CASE_TEXTS)
    for seed in range(70):
        parts = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(source_words))
            parts += source_words[
                start : start + window + rng.choice((-1, 0, 1, 40))
            ] + words(generate_text(seed, rng.randint(0, 3)))
        texts.append(
            "".join(word + rng.choice((" ", " ", "\n", " \t")) for word in parts)
        )
    texts += (
        [" ".join(rng.choices("ab", (9, 1), k=120)) for _ in range(8)]
        + [texts[20]] * 25
        + ["la " * 400] * 2
    )
    ids = [
        rng.choice((None, 5, -(2**40))) if rng.random() < 0.1 else rng.randrange(10**12)
        for _ in texts
    ]
    docs_df = table(
        huge, "row int, doc_id bigint, text string", *zip(range(len(ids)), ids, texts)
    ).repartition(3)
    result = sorted(
        remove_repeated_passages(docs_df, window, shortest).collect(),
        key=lambda row: row.row,
    )
    expected = reference_substring_dedup(ids, texts, window)
    assert [words(row.text) for row in result] == expected
    assert [(row.n_words, row.n_words - row.n_removed) for row in result] == [
        (len(words(text)), len(retained_words))
        for text, retained_words in zip(texts, expected)
    ]
    assert 0 < sum(0 < row.n_removed < row.n_words for row in result) < len(result)


def test_preserves_whitespace_and_other_columns(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    texts = [
        f"{passage} {passage}",
        f" Head\n\n{passage}\ntail  é\n",
        f"{long_text} {passage}",
        passage.upper(),
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    deduplicated_df = remove_repeated_passages(docs_df)
    assert collect_in_id_order(deduplicated_df, "text") == [
        texts[0],
        " Head\n\ntail  é\n",
        f"{long_text} ",
        texts[3],
        None,
    ]
    assert collect_in_id_order(deduplicated_df, "removed") == [
        [],
        [(1, 61)],
        [(40_000, 40_060)],
        [],
        [],
    ]
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed", "removed"]
    assert set(rows(deduplicated_df, "_starts", "text_hash", "_fields")) == {
        ("mine",) * 3
    }


def test_window_doubles_until_no_repeats_remain(spark):
    source_words = [f"w{i}" for i in range(300)]
    parts = [
        source_words,
        source_words[:7],
        source_words[10:18],
        source_words[20:51],
        source_words[100:132],
        source_words[200:290],
    ]
    docs_df = documents(spark, [*map(" ".join, parts), None])
    assert collect_in_id_order(
        longest_repeats(docs_df, window=8, shortest=4), "longest_repeat"
    ) == [64, 0, 8, 16, 32, 64, 0]


def test_removes_nothing_for_same_id_duplicates_or_empty_table(spark):
    texts = [generate_text(1, 80), generate_text(1, 80), generate_text(2, 80)]
    assert (
        rows(remove_repeated_passages(documents(spark, texts, [3, 3, 4])), "n_removed")
        == [(0,)] * 3
    )
    assert (
        rows(remove_repeated_passages(documents(spark, [])))
        == rows(longest_repeats(documents(spark, [])))
        == []
    )
