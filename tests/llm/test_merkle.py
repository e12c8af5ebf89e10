import hashlib
import random
import re
from collections import Counter

import pytest

from platewise.llm.merkle import fingerprint, locate_edits
from tests.comparing import physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    documents,
    generate_text,
    with_conflicting_columns,
)


def digest(level: str, content: str) -> str:
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def root(text: str | None) -> str:
    sections = [""]
    for paragraph in re.findall(r"[^\n]+\n*|\n+", text or ""):
        leaf = digest("paragraph", paragraph)
        sections[-1] += leaf
        if leaf[0] in "01" or paragraph.endswith("\n\n") or paragraph == "\r\n":
            sections.append("")
    return digest(
        "root", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "b\na",
        "a\n\nb",
        "a\nb",
        generate_text(1, 50_000),
    ]
    fingerprinted = fingerprint(with_conflicting_columns(documents(spark, texts)))
    roots = collect_in_id_order(fingerprinted, "fingerprint")
    assert roots == [root(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(fingerprinted))


def test_insertion_changes_only_the_containing_section(spark):
    lines = [f"line {number}\n" for number in range(400)]
    texts = [
        "".join(lines),
        *("".join([*lines[:pos], f"new {pos}\n", *lines[pos:]]) for pos in range(20)),
    ]
    trees = collect_in_id_order(fingerprint(documents(spark, texts)), "tree")
    before, *edited = ({section.hash for section in tree.sections} for tree in trees)
    assert len(before) > 25
    assert all(len(before - after) <= 1 <= len(after - before) <= 2 for after in edited)


def test_tree_diff_locates_edits(spark):
    lines = [f"😋 line {number}\n" for number in range(5_000)]
    old = "".join(lines)
    new = "".join([*lines[:10], "added\n", *lines[10:700], "changed\n", *lines[701:-1]])
    (edits,) = locate_edits(documents(spark, [old]), documents(spark, [new])).collect()
    assert [old[start:end] for start, end in edits.removed] == [lines[700], lines[-1]]
    assert [new[start:end] for start, end in edits.added] == ["added\n", "changed\n"]
    assert not edits.equal and edits.likeness == pytest.approx(
        1 - 37 / (len(old) + len(new))
    )


def test_sentence_spans_cover_text_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "...and? So!  it ends",
        " \r\n.\n\n😋. é",
        "x" * 100_000,
        "No. " * 20_000,
    ]
    for text, tree in zip(
        texts, collect_in_id_order(fingerprint(documents(spark, texts)), "tree")
    ):
        spans = [
            sentence
            for section in tree.sections
            for paragraph in section.paragraphs
            for sentence in paragraph.sentences
        ]
        assert [0, *(span.end for span in spans)] == [
            *(span.start for span in spans),
            len(text or ""),
        ]


def test_locates_edit_in_long_paragraph_at_sentence_level(spark):
    old = "Title\n" + "".join(
        f"😋 This is sentence {number}. " for number in range(500)
    )
    new = old.replace("sentence 321.", "different!")
    (edits,) = locate_edits(documents(spark, [old]), documents(spark, [new])).collect()
    assert [old[start:end] for start, end in edits.removed] == [
        "😋 This is sentence 321. "
    ]
    assert [new[start:end] for start, end in edits.added] == ["😋 This is different! "]
    assert 0.99 < edits.likeness < 1


@pytest.mark.parametrize("unit", ["Buy now. ", "Buy now\n", "Title\nBuy now.\n\n"])
def test_locates_added_and_removed_duplicates(spark, unit):
    texts = [unit, unit * 1000]
    insertion, deletion = (
        locate_edits(documents(spark, texts), documents(spark, texts[::-1]))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        insertion.removed == deletion.added == []
        and insertion.added == deletion.removed
    )
    assert [pos for span in insertion.added for pos in range(*span)] == list(
        range(len(unit), 1000 * len(unit))
    )
    assert insertion.likeness == deletion.likeness == pytest.approx(2 / 1001)


def test_edits_equal_multiset_difference_of_sentences(spark):
    rng = random.Random(1)
    versions = [
        rng.choices(["A. ", "😋! ", "B.\n", "Cc?\n", "D.\n\n"], k=rng.randrange(40))
        for _ in range(200)
    ]
    before, after = (
        documents(spark, list(map("".join, snapshot)))
        for snapshot in (versions[:-1], versions[1:])
    )
    for edits in locate_edits(before, after).collect():
        old, new = versions[edits.doc_id : edits.doc_id + 2]
        for spans, sentences, other_sentences in (
            (edits.removed, old, new),
            (edits.added, new, old),
        ):
            assert spans == sorted(set(spans))
            assert Counter(
                "".join(sentences)[start:end] for start, end in spans
            ) == Counter(sentences) - Counter(other_sentences)


def test_null_new_and_duplicate_ids(spark):
    before = documents(
        spark, ["same", "same", None, "a\nb\n", "gone", "x"], [1, 1, 2, 3, 4, None]
    )
    after = documents(
        spark,
        ["same", "same", "", "b\na\n", "other", "x", "new"],
        [1, 1, 2, 3, 4, None, 5],
    )
    assert rows(locate_edits(before, with_conflicting_columns(after))) == [
        (None, False, 0.0, [], [(0, 1)]),
        *[(1, True, 1.0, [], [])] * 2,
        (2, True, 1.0, [], []),
        (3, False, 1.0, [], []),
        (4, False, 0.0, [(0, 4)], [(0, 5)]),
        (5, False, 0.0, [], [(0, 3)]),
    ]


def test_empty_table(spark):
    assert (
        rows(fingerprint(documents(spark, [])))
        == rows(locate_edits(*[documents(spark, [])] * 2))
        == []
    )
