"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston 1991).

Pieces are randomly partitioned into pools of bounded size, so each pool reflects the corpus's length
distribution and is packed independently. Only each piece's row id and length are shuffled to the pools.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import assign_block
from platewise.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from platewise.llm.coded_words import ENCODING_BATCH_BYTES
from platewise.llm.rows import left_join_on_keys, store, unique_column_name
from platewise.llm.tokenizing import BatchEncoder, read_tokenizer

SEQUENCE_TOKENS = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with ids as little-endian unsigned 32-bit integers.
    Only a document's first piece can be shorter than ``capacity``. A null or empty text yields just
    ``eos_id``, and rows with a null or duplicate ``doc_id`` are included. With ``special_as_text``,
    special token strings within a text are encoded as ordinary text.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, ENCODING_BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_definition, special_as_text)
            ids, offsets = encoder.encode(batch["text"])
            piece_counts, first_lengths = (
                part + 1 for part in np.divmod(np.diff(offsets), capacity)
            )
            doc_index = segment_ids(piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            lengths = np.where(piece_index == 0, first_lengths[doc_index], capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": first_lengths[doc_index]
                    + piece_index * capacity
                    - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id), sizes_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _LengthHistogram:
    """Counts of the remaining unpacked pieces by length."""

    def __init__(self, lengths: np.ndarray):
        self.counts = np.bincount(lengths)

    def fill(self, capacity: int) -> list[int]:
        """Greedily fill ``capacity`` by repeatedly removing the longest piece that fits."""
        available = np.flatnonzero(self.counts).tolist()
        selected = []
        end = len(available)
        while end := bisect_right(available, capacity, hi=end):
            end -= 1
            length = available[end]
            n_pieces = min(int(self.counts[length]), capacity // length)
            self.counts[length] -= n_pieces
            selected += [length] * n_pieces
            capacity -= length * n_pieces
        return selected

    def trade(self, length: int, capacity: int) -> list[int]:
        """Swap a piece for the pair that best fills ``capacity``, if that pair is a tighter fit."""
        available = np.flatnonzero(self.counts[:capacity])
        max_partner_index = np.arange(len(available)) - (self.counts[available] < 2)
        partner_index = np.minimum(
            np.searchsorted(available, capacity - available, "right") - 1,
            max_partner_index,
        )
        pair_sums = np.where(
            partner_index >= 0, available + available[partner_index], 0
        )
        if pair_sums.max(initial=0) <= length:
            return [length]
        # On ties, argmax picks the most balanced pair, which saves short pieces for small gaps.
        best = pair_sums.argmax()
        pair = [int(available[best]), int(available[partner_index[best]])]
        self.counts[length] += 1
        np.subtract.at(self.counts, pair, 1)
        return pair


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Return the piece lengths per sequence. Each is filled greedily, then its smallest piece may be swapped for two."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    histogram = _LengthHistogram(lengths)
    sequences = []
    while sequence := histogram.fill(capacity):
        gap = capacity - sum(sequence)
        # Don't swap out a sequence's only piece: it would still need its own sequence later.
        if gap and len(sequence) > 1:
            sequence[-1:] = histogram.trade(sequence[-1], sequence[-1] + gap)
        sequences.append(sequence)
    return sequences


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 50_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is at most ``capacity``.

    Offsets are contiguous from 0, and duplicate rows are packed separately. Rows with a null or zero
    length get nulls. Each pool holds about ``pool_pieces`` pieces, regardless of their ids or lengths.
    """
    row_id_col = unique_column_name(pieces, "_number")
    with_row_ids = store(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    n_pools = max(1, math.ceil(with_row_ids.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "ascending"), ("number", "ascending")])
        sequences = best_two_fit(pool["length"].to_numpy(), capacity)
        piece_counts = np.array([len(sequence) for sequence in sequences])
        lengths = np.concatenate(sequences)
        sequence_index = segment_ids(piece_counts)
        offsets = sizes_to_offsets(lengths)[:-1]
        length_order = np.argsort(lengths, kind="stable")
        return pa.table(
            {
                "number": pool["number"],
                "sequence_id": sequence_index[length_order] * n_pools
                + pool["pool"][0].as_py(),
                "offset": (
                    offsets - offsets[sizes_to_offsets(piece_counts)[sequence_index]]
                )[length_order],
            }
        )

    assignments = (
        with_row_ids.filter("length > 0")
        .select(
            F.col(row_id_col).alias("number"),
            "length",
            assign_block(row_id_col, n_pools).alias("pool"),
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "number bigint, sequence_id bigint, offset bigint")
    )
    return left_join_on_keys(with_row_ids, assignments, number=F.col(row_id_col)).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
