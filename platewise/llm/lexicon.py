"""Word-level corpus encoding whose cost scales with the number of distinct words, without shuffling the text.

A bounded lexicon of the most frequent words is encoded once and broadcast to every task, which looks up
words one batch at a time. Out-of-lexicon words are encoded inline.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.batches import row_slices, slice_batches
from platewise.llm.coded_words import ENCODING_BATCH_BYTES, DictionaryEncodedWords
from platewise.llm.rows import store
from platewise.operators.ranking import assign_index

_MAX_WORD_BYTES = 32
_WORDS_PER_SPLIT = 2**14


def _pretokenize(texts: pa.Array, pattern: str) -> DictionaryEncodedWords:
    """Split texts into matches of ``pattern``, running the regex once per distinct space-delimited segment."""
    encoded = DictionaryEncodedWords.of(texts)
    find_all = regex.compile(pattern).findall
    segments = encoded.distinct.cast(pa.string())
    list_type = pa.list_(pa.string())
    chunks = (
        segments[start : start + _WORDS_PER_SPLIT]
        for start in range(0, len(segments) + 1, _WORDS_PER_SPLIT)
    )
    matches = pa.concat_arrays(
        [
            pa.array(map(find_all, chunk.to_numpy(zero_copy_only=False)), list_type)
            for chunk in chunks
        ]
    )
    words = matches.values.dictionary_encode()
    return DictionaryEncodedWords(
        words.dictionary,
        *encoded.replaced(pa.ListArray.from_arrays(matches.offsets, words.indices))
    )


def most_frequent_words(docs: DataFrame, pattern: str, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short matches of ``pattern`` as a ``word`` column.

    Words that occur only once in the corpus are excluded. Ties are broken in lexicographic order.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODING_BATCH_BYTES):
            words = _pretokenize(batch["text"], pattern)
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, n bigint"
    )
    short_words = partial_counts.filter(F.octet_length("word") <= _MAX_WORD_BYTES)
    counts = store(
        short_words.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    return (
        assign_index(counts, [F.desc("n"), "word"])
        .filter(F.col("idx") < max_words)
        .select("word")
    )


def _look_up_words(
    words: DictionaryEncodedWords, lexicon: pa.RecordBatch
) -> pa.StructArray:
    """Look up token ids, using ``~code`` as a placeholder for out-of-lexicon words, then split at the placeholders."""
    indices = np.arange(len(words.distinct) + 1, dtype=np.int32)
    matched_codes = pc.index_in(lexicon["word"], words.distinct)
    entry_idx = len(lexicon) + indices[:-1]
    entry_idx[matched_codes.drop_null().to_numpy()] = np.flatnonzero(
        matched_codes.is_valid()
    )
    ids_by_word = pa.concat_arrays(
        [lexicon["ids"], pa.ListArray.from_arrays(indices, ~indices[:-1])]
    ).take(entry_idx)
    ids, offsets = words.replaced(ids_by_word)

    miss_idx = np.flatnonzero(ids < 0)
    miss_offsets = np.searchsorted(miss_idx, offsets)
    run_offsets = np.sort(
        np.concatenate([offsets - miss_offsets, miss_idx - np.arange(len(miss_idx))])
    )
    runs = pa.ListArray.from_arrays(
        miss_offsets + np.arange(len(offsets)),
        pa.ListArray.from_arrays(run_offsets, ids[ids >= 0]),
    )
    unlisted = pa.ListArray.from_arrays(
        miss_offsets, words.distinct.take(~ids[miss_idx])
    )
    return pa.StructArray.from_arrays([runs, unlisted], ["runs", "unlisted"])


def build_lexicon_lookup(
    lexicon: DataFrame, pattern: str
) -> Callable[[Column], Column]:
    """Build a UDF that returns a text's out-of-lexicon words (``unlisted``) and the ``runs`` of ids around them.

    ``lexicon`` has ``word, ids`` and is broadcast, so it must be bounded, like the output of ``most_frequent_words``.
    """
    schema = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
    columns = [
        column.combine_chunks()
        for column in lexicon.select(*schema.names).toArrow().cast(schema).columns
    ]
    broadcast_lexicon = lexicon.sparkSession.sparkContext.broadcast(
        pa.record_batch(columns, schema=schema)
    )

    @F.arrow_udf("runs array<array<int>>, unlisted array<string>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in row_slices(texts, ENCODING_BATCH_BYTES):
                yield _look_up_words(
                    _pretokenize(texts[rows], pattern), broadcast_lexicon.value
                )

    return look_up
