"""Select documents that resemble a target corpus by importance resampling (Xie et al. 2023).

Target and raw text each get a generative model: a distribution over hashed unigrams and bigrams.
A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import DEFAULT_SEED
from platewise.llm.batches import TextBuffer, segment_ids, slice_batches, window_hashes
from platewise.llm.rows import (
    left_join_on_keys,
    store,
    unique_column_name,
    text_or_empty,
)
from platewise.operators.ranking import assign_index

# A token is a run of word characters (class 1) or punctuation (class 2); non-ASCII bytes count as letters.
_BYTE_CLASSES = np.array(
    [
        0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram. Case is preserved as a quality signal."""
    buffer = TextBuffer.of(texts)
    tokens = buffer.words(_BYTE_CLASSES)
    unigrams = buffer.hashes(tokens)
    row_idx = segment_ids(np.diff(tokens.offsets))
    same_row = row_idx[:-1] == row_idx[1:]
    hashes = np.concatenate([unigrams, window_hashes(unigrams, 2)[same_row]])
    return np.concatenate([row_idx, row_idx[1:][same_row]]), (
        hashes % np.uint64(n_buckets)
    ).view(np.int64)


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = 2**14,
    max_target_docs: int = 200_000,
    prior: float = 1.0,
) -> np.ndarray:
    """Compute each bucket's log probability ratio of target text to all of ``docs``, in a single pass.

    The target is the documents with a ``doc_id`` in ``target_ids``, or a deterministic sample of
    ``max_target_docs`` of those ids if there are more. Its counts are smoothed towards the raw model by
    ``prior`` n-grams per bucket, so without any target text every ratio is 1.
    """
    sampled_ids = (
        target_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_target_docs)
    )
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids.withColumn("target", F.lit(True))), "doc_id", "left"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, n_buckets), np.int64)
        for batch in slice_batches(batches):
            row_idx, buckets = hashed_ngrams(batch["text"], n_buckets)
            is_target = batch["target"].is_valid().to_numpy(zero_copy_only=False)
            raw_counts += np.bincount(buckets, minlength=n_buckets)
            target_counts += np.bincount(
                buckets[is_target[row_idx]], minlength=n_buckets
            )
        non_empty = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": non_empty,
                "raw": raw_counts[non_empty],
                "target": target_counts[non_empty],
            }
        )

    partial_counts = flagged.select("text", "target").mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    counts = np.zeros((n_buckets, 2))
    for bucket, *sums in (
        partial_counts.groupBy("bucket").sum("raw", "target").collect()
    ):
        counts[bucket] = sums
    raw_probs = (counts[:, 0] + 1) / (counts[:, 0].sum() + n_buckets)
    smoothed_target = counts[:, 1] + prior * n_buckets * raw_probs
    return np.log(smoothed_target / smoothed_target.sum() / raw_probs)


def _row_key() -> Column:
    """Hash ``doc_id`` and text into a key that distinguishes documents even if their ids are null or duplicated."""
    return F.unhex(
        F.sha2(F.concat(F.format_string("%s:", "doc_id"), text_or_empty()), 256)
    )


def _compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_idx, buckets = hashed_ngrams(batch["text"], len(log_ratios))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "n_ngrams": np.bincount(row_idx, minlength=len(batch)),
                    "log_weight": np.bincount(
                        row_idx, log_ratios[buckets], len(batch)
                    ).astype(float),
                }
            )

    texts = docs.select(_row_key().alias("key"), F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        score_batches, "key binary, doc_id bigint, n_ngrams bigint, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rank rows with a unique ``key`` by ``log_weight`` plus Gumbel noise, and mark the top ``k`` as ``selected``.

    The noise is a hash of the key, so it is deterministic across task retries. Each task sorts only one range.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2**52
    perturbed = weights.select(
        "key", (F.col("log_weight") - F.log(-F.log(uniform))).alias("priority")
    )
    ranked = assign_index(
        perturbed, [F.desc("priority"), "key"], offset=1
    ).withColumnRenamed("idx", "rank")
    return ranked.withColumn("selected", F.col("rank") <= k)


def _weight_and_rank(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the weights of all rows and the ranks of the distinct rows with at least one token."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share to keep must lie between 0 and 1, not {fraction}")
    weights = store(_compute_log_weights(docs, log_ratios))
    candidates = store(
        weights.filter("n_ngrams > 0")
        .groupBy("key")
        .agg(F.max("log_weight").alias("log_weight"))
    )
    return weights, store(
        gumbel_top_k(candidates, round(fraction * candidates.count()), seed)
    )


def rank_by_importance(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``doc_id, n_ngrams, log_weight, priority, rank`` and a ``selected`` flag for each document.

    Samples ``fraction`` of the documents with at least one token. A null or blank text has log weight 0 and a null
    rank, and is never selected. Rows with the same ``doc_id`` and text are sampled as one and get the same result.
    """
    weights, ranked = _weight_and_rank(docs, log_ratios, fraction, seed)
    return weights.join(ranked, "key", "left").drop("key").fillna({"selected": False})


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows of ``docs`` selected by ``rank_by_importance``."""
    selected_col = unique_column_name(docs, "_selected")
    selection = _weight_and_rank(docs, log_ratios, fraction, seed)[1].select(
        "key", F.col("selected").alias(selected_col)
    )
    return (
        left_join_on_keys(docs, selection, key=_row_key())
        .filter(F.col(selected_col))
        .drop(selected_col)
    )
