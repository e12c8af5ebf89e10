import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from platewise.llm.queries import pack_sequences
from tests.comparing import rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            (a, b)
            for i, a in enumerate(remaining)
            for b in remaining[i + 1 :]
            if sequence[-1] < a + b <= swap_capacity
        ]
        if pairs and len(sequence) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        sequences.append(sequence)
    return sequences


def count_sequences(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 40), max_size=40))
@settings(max_examples=300)
def test_best_two_fit_matches_reference_implementation(lengths):
    sequences = best_two_fit(np.array(lengths, int), 40)
    assert sequences == reference_best_two_fit(lengths, 40)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10) == [[4, 3, 3], [4, 3, 3]]
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_two_fit(np.array([11]), 10)


def test_splits_only_long_documents_and_preserves_all_tokens(
    either, tokenizer, tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127, 128)),
        generate_text(1, 20_000),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(documents(either, texts)), tokenizer_path, 64
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 64, pool_pieces=300)
    packed_rows = sorted(
        packed.collect(), key=lambda piece: (piece.doc_id, piece.piece)
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, *_ in rows(assemble_sequences(packed))
    }
    assert count_sequences(packed_rows, 64) == len(sequences)
    restored = defaultdict(list)
    for piece in packed_rows:
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_special_token_can_be_encoded_as_plain_text(spark, tokenizer_path):
    docs = documents(spark, ["<|endoftext|>"])
    assert tokenize_into_pieces(docs, tokenizer_path).first().length == 2
    assert (
        tokenize_into_pieces(docs, tokenizer_path, special_as_text=True).first().length
        > 2
    )


def test_null_and_duplicate_rows_and_empty_table(spark, tokenizer_path):
    docs = documents(spark, ["one two"] * 4, [None, None, 7, 7])
    assert rows(pack_pieces(tokenize_into_pieces(docs, tokenizer_path)), "offset") == [
        (0,),
        (3,),
        (6,),
        (9,),
    ]
    assert rows(pack_pieces(table(spark, "length int", (None,), (0,), (5,)))) == [
        (None,) * 3,
        (0, None, None),
        (5, 0, 0),
    ]
    assert (
        rows(pack_pieces(tokenize_into_pieces(documents(spark, []), tokenizer_path)))
        == []
    )


def test_sequence_count_is_near_lower_bound_on_sample_data(
    spark, sample_folder, tokenizer
):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4")
        for doc in docs
    }
    pieces = pack_sequences(spark, sample_folder).collect()
    n_tokens = sum(map(len, ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == n_tokens
    assert count_sequences(pieces, 2048) <= 1.005 * math.ceil(n_tokens / 2048)
