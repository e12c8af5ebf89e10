"""Tests for the expressions and array helpers shared by the operators."""

import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.llm.batches import SLICE_BYTES, TextBuffer, row_slices, window_hashes
from platewise.llm.expressions import count_at_most, find_match_spans, running_totals
from platewise.llm.tables import get_tokenizer_path
from platewise.llm.tokenizing import BatchEncoder, read_tokenizer
from tests.comparing import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    documents,
    generate_text,
)

EDGE_CASE_TEXT_LISTS = st.lists(
    st.none() | st.text("ab's1. \n\t\x00  é中😋", max_size=30), max_size=8
)


def test_running_totals_and_binary_search(spark):
    arrays = [list(range(1, n + 1)) for n in (0, 1, 127, 128, 129, 256, 1000)]
    df = table(spark, "doc_id int, numbers array<int>", *enumerate(arrays))
    assert collect_in_id_order(
        df.withColumn("sums", running_totals(F.col("numbers"))), "sums"
    ) == [[*accumulate(a)] for a in arrays]
    probes = [0, 1, 64, 128, 999, 5000]
    counts = F.transform(
        F.lit(probes), lambda probe: count_at_most(F.col("numbers"), probe)
    )
    assert collect_in_id_order(df.withColumn("counts", counts), "counts") == [
        [bisect_right(a, p) for p in probes] for a in arrays
    ]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "12", "😋 7 é 88", "no digits", "1 " * 400]
    spans = collect_in_id_order(
        documents(spark, texts).withColumn(
            "found", find_match_spans(F.col("text"), "[0-9]+")
        ),
        "found",
    )
    assert spans == [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]


@given(EDGE_CASE_TEXT_LISTS)
@settings(max_examples=300)
def test_word_splitting_and_hashing(texts):
    batch = TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = batch.words()
    word_bytes = [
        batch.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    expected = [(text or "").encode().split() for text in texts]
    assert [
        word_bytes[first:end] for first, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    hashes = batch.hashes(words).tolist()
    assert len(set(word_bytes)) == len(set(hashes)) == len(set(zip(word_bytes, hashes)))


@pytest.mark.parametrize("length", [1, 2, 5, 13, 50])
def test_window_hashes_match_iff_windows_are_equal(length):
    symbols = np.random.default_rng(1).choice(2, 3_000, p=[0.9, 0.1])
    windows = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    hashes = window_hashes(
        np.array([2**61 + 5, 3**39], np.uint64)[symbols], length
    ).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slices_cover_every_row_once():
    texts = pa.array([None, "a" * 25, "b", "c" * 9, "", "d"])
    assert [
        row for row_slice in row_slices(texts, 10) for row in range(6)[row_slice]
    ] == list(range(6))
    assert row_slices(texts[:0]) == []


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> BatchEncoder:
    return BatchEncoder(read_tokenizer(tokenizer_path))


@given(EDGE_CASE_TEXT_LISTS | st.just(EDGE_CASE_TEXTS))
@settings(max_examples=300)
def test_encoding_distinct_words_equals_encoding_whole_texts(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_multi_slice_batch_shares_one_dictionary(encoder, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5_000), generate_text(2, 5_000, "el")]
    repeats = 2 * SLICE_BYTES // sum(len(text or "") for text in texts)
    expected = [tokenizer.encode(text or "").ids for text in texts] * repeats + [
        tokenizer.encode("last").ids
    ]
    ids, offsets = encoder.encode(pa.array(texts * repeats + ["last"]))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
