"""Cross-document substring deduplication, using a search that doubles the window length at each level.

A window can repeat only if the shorter windows inside it do. The search starts with short windows and
doubles the length of those found in at least two documents, until no candidates remain. Each level
reads only the documents that still have a candidate.

Below the target length, windows are compared only at anchors (winnowing; Schleimer et al. 2003).
Each target-length window selects its anchor from its own words, so equal windows select the same one and
there are no false negatives. At or above the target length, every candidate is compared by a 128-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.batches import (
    TextBuffer,
    to_binary_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    row_slices,
    segment_sums,
    slice_batches,
    window_hashes,
)
from platewise.llm.rows import (
    left_join_on_keys,
    store,
    store_and_clean_up,
    unique_column_name,
    with_struct_fields,
)

WINDOW_WORDS = 50
MIN_WINDOW_WORDS = 13

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_WINDOWS_SCHEMA = "high bigint, low bigint, doc_id bigint, text_hash bigint, start int, repeated boolean, later boolean"


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes. Ties go to the first."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & index_mask).view(np.int64)


def _to_batch_positions(starts: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Convert document-relative word indices to batch-relative indices."""
    counts = pc.list_value_length(starts).fill_null(0).to_numpy()
    return starts.flatten().to_numpy() + np.repeat(offsets[:-1], counts)


@dataclass(frozen=True)
class _SearchLevel:
    """One level of the search for ``window``-word repeats.

    Compares windows of ``length`` words. ``previous`` is the preceding level's length, or 0 for the first level.
    """

    window: int
    shortest: int
    length: int
    previous: int = 0

    @classmethod
    def first(cls, window: int, shortest: int) -> Self:
        if min(window, shortest) < 1:
            raise ValueError("a window needs at least one word")
        return cls(window, min(shortest, window), min(shortest, window))

    def doubled(self) -> Self:
        """Return the next level, doubling the length without skipping over the target length."""
        length = (
            self.window
            if self.length < self.window < 2 * self.length
            else 2 * self.length
        )
        return replace(self, length=length, previous=self.length)

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, previous_starts: pa.ListArray
    ) -> np.ndarray:
        """Return the start positions of this level's candidate windows, pruned by the previous level's matches."""
        is_candidate = np.full(len(hashes), not self.previous)
        is_candidate[_to_batch_positions(previous_starts, offsets)] = True
        positions = concat_ranges(
            offsets[:-1],
            np.maximum(np.diff(offsets) - max(self.window, self.length) + 1, 0),
        )
        if self.length > self.window:
            return positions[
                is_candidate[positions] & is_candidate[positions + self.previous]
            ]
        max_anchor_length = self.shortest
        while 2 * max_anchor_length < self.window:
            max_anchor_length *= 2
        anchors = _sliding_argmin(
            window_hashes(hashes, self.shortest), self.window - max_anchor_length + 1
        )[positions]
        if self.length == self.window:
            return positions[is_candidate[anchors]]
        return anchors[is_candidate[anchors] & (np.diff(anchors, prepend=-1) > 0)]

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hashed candidate windows, flagging duplicates within each batch.

        A window found in an earlier document of the same batch is a known duplicate, so its key is salted to
        avoid skew. However common a passage is, its unsalted key gets the rows of only one document per batch.
        """
        for batch in slice_batches(batches):
            doc_keys = np.column_stack(
                [batch[name].to_numpy() for name in _DOCUMENT_KEY]
            )
            doc_keys, unique_rows = np.unique(doc_keys, axis=0, return_index=True)
            texts = TextBuffer.of(batch["text"].take(unique_rows))
            words = texts.words()
            hashes = texts.hashes(words)
            positions = self._candidates(
                hashes, words.offsets, batch["starts"].take(unique_rows)
            )
            high = window_hashes(hashes, self.length, seed=1)[positions]
            low = (
                window_hashes(hashes, self.length, seed=2)[positions]
                if self.length >= self.window
                else np.zeros_like(high)
            )
            order = np.argsort(high, kind="stable")
            positions = positions[order]
            high = high[order]
            low = low[order]
            row = np.searchsorted(words.offsets, positions, "right") - 1
            doc_id, text_hash = doc_keys[row].T
            is_boundary = np.ones(len(positions) + 1, bool)
            is_boundary[1:-1] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            bounds = np.flatnonzero(is_boundary)
            group_ids = segment_ids(np.diff(bounds))
            min_doc_id = doc_id[bounds[group_ids]]
            max_doc_id = doc_id[bounds[group_ids + 1] - 1]
            is_later = doc_id > min_doc_id
            yield pa.record_batch(
                {
                    "high": np.where(
                        is_later, mix64(high + mix64(doc_id.astype(np.uint64))), high
                    ).view(np.int64),
                    "low": low.view(np.int64),
                    "doc_id": doc_id,
                    "text_hash": text_hash,
                    "start": (positions - words.offsets[row]).astype(np.int32),
                    "repeated": min_doc_id < max_doc_id,
                    "later": is_later,
                }
            ).take(np.argsort(order))


def _initial_candidates(docs: DataFrame) -> DataFrame:
    """Build the input of the first level, where every window is still a candidate."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "text",
        "cast(array() AS array<int>) AS starts",
    )
    # A window's shuffle key depends on its batch, so a retried task must produce the same batches.
    return texts.sortWithinPartitions(*_DOCUMENT_KEY)


def _find_repeated_windows(
    texts: DataFrame, level: _SearchLevel, later_only: bool = False
) -> DataFrame:
    """Return per-document ``starts`` of the level's windows found in another document (an earlier one if ``later_only``)."""
    by_hash = Window.partitionBy("high", "low")
    min_doc_id = F.min("doc_id").over(by_hash)
    max_doc_id = F.max("doc_id").over(by_hash)
    is_match = (
        F.col("later") | (F.col("doc_id") > min_doc_id)
        if later_only
        else F.col("repeated") | (min_doc_id < max_doc_id)
    )
    matches = (
        texts.mapInArrow(level.windows, _WINDOWS_SCHEMA)
        .withColumn("survives", is_match)
        .filter("survives")
    )
    # Each task holds few windows per document, so partial aggregation before the shuffle gains nothing.
    return (
        matches.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )


def _filter_candidates(texts: DataFrame, level: _SearchLevel) -> DataFrame:
    """Keep the documents with a repeated window at this level, as input for the next level."""
    return store(
        texts.drop("starts").join(
            store(_find_repeated_windows(texts, level)), _DOCUMENT_KEY
        )
    )


def _find_duplicate_windows(docs: DataFrame, window: int, shortest: int) -> DataFrame:
    """Return per-document ``starts`` of the target-length windows found in an earlier document.

    The search stops at the target length because longer windows would cover no additional words.
    """
    texts = _initial_candidates(docs)
    level = _SearchLevel.first(window, shortest)
    while level.length < window:
        texts = _filter_candidates(texts, level)
        level = level.doubled()
        if texts.isEmpty():
            break
    return _find_repeated_windows(texts, level, later_only=True)


def _remove_windows(
    texts: pa.Array, starts: pa.ListArray, window: int
) -> pa.StructArray:
    """Merge the windows at the ascending ``starts`` into spans and remove each with its trailing whitespace."""
    batch = TextBuffer.of(texts)
    words = batch.words()
    positions = _to_batch_positions(starts, words.offsets)
    row = np.searchsorted(words.offsets, positions, "right") - 1
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) > window) | (np.diff(row) > 0)
    start = positions[is_boundary[:-1]]
    end = positions[is_boundary[1:]] + window
    row = row[is_boundary[:-1]]
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    byte_start = words.starts[start]
    byte_end = np.minimum(
        np.append(words.starts, len(batch.data))[end], batch.offsets[row + 1]
    )
    segment_sizes = np.diff(
        np.column_stack([byte_start, byte_end]).ravel(),
        prepend=0,
        append=len(batch.data),
    )
    retained_bytes = batch.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    cleaned = to_binary_array(
        retained_bytes,
        batch.offsets - sizes_to_offsets(byte_end - byte_start)[span_offsets],
    ).cast(pa.string())
    spans = pa.StructArray.from_arrays(
        [start - words.offsets[row], end - words.offsets[row]], ["start", "end"]
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), cleaned, None),
        "n_words": np.diff(words.offsets),
        "n_removed": segment_sums(end - start, span_offsets),
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }
    return pa.record_batch(columns).to_struct_array()


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shortest: int = MIN_WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, always against the original input. Returns the
    documents with the remaining ``text`` (formatting preserved), plus ``n_words``, ``n_removed`` and the
    ``removed`` spans as word indices. ``shortest`` is the first level's length and does not affect the result.

    Repeats within a document, or across rows with the same ``doc_id``, are kept. A null text stays null and has
    no words. Rows with a null ``doc_id`` are excluded from matching and keep their full text.
    """
    starts_col = unique_column_name(docs, "_starts")
    duplicates = store_and_clean_up(
        docs.sparkSession,
        lambda: _find_duplicate_windows(docs, window, shortest).toDF(
            *_DOCUMENT_KEY, starts_col
        ),
    )

    @F.arrow_udf(
        "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
    )
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(texts[rows], starts[rows], window)
                for rows in row_slices(texts)
            ]
        )

    joined = left_join_on_keys(
        docs, duplicates, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    return with_struct_fields(joined, remove_windows_udf("text", starts_col)).drop(
        starts_col
    )


def longest_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shortest: int = MIN_WINDOW_WORDS
) -> DataFrame:
    """Add ``longest_repeat``: the length of the longest word sequence shared with another ``doc_id``.

    The length is rounded down to ``window`` times a power of two. It is 0 if no sequence of ``window`` words
    is shared, or if the id or text is null.
    """
    texts = _initial_candidates(docs)
    level = _SearchLevel.first(window, shortest)
    repeat_lengths = texts.select(
        *_DOCUMENT_KEY, F.lit(0).alias("longest_repeat")
    ).filter(F.lit(False))
    while not (texts := _filter_candidates(texts, level)).isEmpty():
        if level.length >= window:
            repeat_lengths = repeat_lengths.union(
                texts.select(*_DOCUMENT_KEY, F.lit(level.length))
            )
        level = level.doubled()
    longest = store(
        repeat_lengths.groupBy(*_DOCUMENT_KEY).agg(
            F.max("longest_repeat").alias("longest_repeat")
        )
    )
    joined = left_join_on_keys(
        docs, longest, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    return joined.withColumn("longest_repeat", F.coalesce("longest_repeat", F.lit(0)))
