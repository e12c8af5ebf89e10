"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

A word is encoded by a fold over its bytes that applies the lowest-ranked merge at each step. The
corpus's distinct words are counted first, and a bounded lexicon of the most frequent is encoded once
and used as a lookup table. Out-of-lexicon words are encoded inline, so the text is never shuffled.
"""

import base64
import json
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.expressions import let
from platewise.llm.lexicon import most_frequent_words, build_lexicon_lookup
from platewise.llm.rows import store_and_clean_up, unique_column_name
from platewise.session import task_slots

# Pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

LEXICON_WORDS = 2**20

_ID_BITS = 24
_NO_MERGE = 2**_ID_BITS - 1
_NO_MERGE_CELL = _NO_MERGE << _ID_BITS
_STRIDE = 7919

# Longer words merge all occurrences of the best pair in one step, to avoid copying the array per occurrence.
_LONG_WORD_BYTES = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _json_literal(value: list, schema: str) -> Column:
    """Build a large literal from JSON, so it is a single plan node that the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _rank_map(ranks: Mapping[bytes, int], n_buckets: int) -> Column:
    """Build the token pair to merge rank lookup as small hash-bucketed maps, since Spark scans maps linearly.

    There are more buckets than ids, so the left id alone is a unique key within a bucket.
    """
    table = [{} for _ in range(n_buckets)]
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                left = ranks[token[:split]]
                right = ranks[token[split:]]
                table[(left * _STRIDE + right) % n_buckets][left] = rank
    return _json_literal(
        [bucket or None for bucket in table], "array<map<string, int>>"
    ).cast("array<map<bigint, bigint>>")


class _BpeMerger:
    """Builds the BPE merge loop as a column expression over an array of cells, one per token.

    A cell packs the rank of merging with the next token (high bits) and the token id (low bits), so the
    minimum cell is the next merge. Both ends are padded with a sentinel token that never merges.
    """

    def __init__(self, rank_map: Column, byte_ids: Column, sentinel_id: int):
        self._rank_map = rank_map
        self._byte_ids = byte_ids
        self._edge_id = sentinel_id

    def _cell(self, left: Column, right: Column) -> Column:
        bucket = F.get(
            self._rank_map, ((left * _STRIDE + right) % (self._edge_id + 1)).cast("int")
        )
        return F.shiftleft(F.coalesce(bucket[left], F.lit(_NO_MERGE)), _ID_BITS) + left

    @staticmethod
    def _id(cell: Column) -> Column:
        return cell.bitwiseAND(_NO_MERGE)

    def _cells(self, ids: Column) -> Column:
        return let(
            ids,
            lambda tokens: F.transform(
                tokens, lambda left, i: self._cell(left, F.get(tokens, i + 1))
            ),
        )

    def _merge_first(self, cells: Column, best: Column) -> Column:
        merged_id = F.shiftright(best, _ID_BITS)

        def merge_at(pos: Column) -> Column:
            new_cells = F.array(
                self._cell(self._id(cells[pos - 2]), merged_id),
                self._cell(merged_id, self._id(cells[pos + 1])),
            )
            return F.flatten(
                F.array(
                    F.slice(cells, 1, pos - 2),
                    new_cells,
                    F.slice(cells, pos + 2, _LONG_WORD_BYTES),
                )
            )

        return let(F.array_position(cells, best).cast("int"), merge_at)

    def _merge_all(self, cells: Column, best: Column) -> Column:
        match_flags = F.array_join(
            F.transform(cells, lambda cell: F.when(cell == best, "m").otherwise("k")),
            "",
        )
        actions = F.split(F.regexp_replace(match_flags, "m.", "md"), "")

        def apply_action(cell: Column, action: Column) -> Column:
            return F.when(action == "m", F.shiftright(cell, _ID_BITS)).when(
                action == "k", self._id(cell)
            )

        return self._cells(F.array_compact(F.zip_with(cells, actions, apply_action)))

    @staticmethod
    def _repeat(
        cells: Column,
        schedule: Column,
        update: Callable[[Column, Column, Column], Column],
    ) -> Column:
        """Call ``update(cells, minimum cell, item)`` for each item of ``schedule`` while a merge remains."""

        def step(acc: Column, item: Column) -> Column:
            min_cell = F.array_min(acc)
            return let(
                min_cell,
                lambda best: F.when(
                    best < _NO_MERGE_CELL, update(acc, best, item)
                ).otherwise(acc),
            )

        return F.aggregate(schedule, cells, step)

    def _merged(
        self, cells: Column, steps: Column, merge: Callable[[Column, Column], Column]
    ) -> Column:
        return self._repeat(
            cells,
            F.array_repeat(F.lit(0), steps),
            lambda acc, best, _: merge(acc, best),
        )

    def fold(self, word: Column) -> Column:
        """Encode one word as token ids."""
        as_bytes = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        n_bytes = F.octet_length(word)
        sentinel = F.array(F.lit(self._edge_id).cast("bigint"))
        initial = self._cells(
            F.flatten(
                F.array(
                    sentinel,
                    F.transform(as_bytes, lambda b: self._byte_ids[F.ascii(b)]),
                    sentinel,
                )
            )
        )
        # Even a no-op step copies the array, so long words run in rounds of doubling step counts until fully merged.
        step_counts = F.lit([2**power for power in range(_ID_BITS)])
        long_merged = self._repeat(
            initial,
            step_counts,
            lambda acc, _, steps: self._merged(acc, steps, self._merge_all),
        )
        merged = F.when(n_bytes > _LONG_WORD_BYTES, long_merged).otherwise(
            self._merged(initial, n_bytes - 1, self._merge_first)
        )
        return F.array_remove(
            F.transform(merged, lambda cell: self._id(cell).cast("int")), self._edge_id
        )


def _with_word_encoder(
    ranks: Mapping[bytes, int], body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call ``body`` with a word-to-ids encoder. The plan holds one rank map however often the encoder is used."""
    sentinel_id = max(ranks.values()) + 1
    byte_ids = _json_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )
    return let(
        _rank_map(ranks, sentinel_id + 1),
        lambda rank_map: body(_BpeMerger(rank_map, byte_ids, sentinel_id).fold),
    )


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, encoding each ``pattern`` match separately.

    There are no special tokens. Null or empty text yields no ids, and duplicate rows are each encoded.
    Every task holds the lexicon of up to ``lexicon_words`` words, at about 30 bytes each (170 at most); its size
    does not affect the result. Like the standard patterns, ``pattern`` must start a match at every space that
    precedes a visible character.
    """
    spark = docs.sparkSession
    lexicon = store_and_clean_up(
        spark,
        lambda: most_frequent_words(docs, pattern, lexicon_words).repartition(
            task_slots(spark)
        ),
    )
    look_up = build_lexicon_lookup(
        lexicon.withColumn(
            "ids", _with_word_encoder(ranks, lambda encoder: encoder(F.col("word")))
        ),
        pattern,
    )
    lookup_col = unique_column_name(docs, "_looked_up")

    def build_ids(encoder: Callable[[Column], Column]) -> Column:
        def append_word_ids(run: Column, word: Column) -> Column:
            return F.when(word.isNull(), run).otherwise(F.concat(run, encoder(word)))

        return F.flatten(
            F.zip_with(
                F.col(lookup_col)["runs"],
                F.col(lookup_col)["unlisted"],
                append_word_ids,
            )
        )

    return (
        docs.withColumn(lookup_col, look_up(F.col("text")))
        .withColumn("ids", _with_word_encoder(ranks, build_ids))
        .drop(lookup_col)
    )


def _concat_pieces(ids: Column, pieces: list[bytes]) -> Column:
    """Concatenate the pieces indexed by ``ids``. ``array_join`` needs strings, but the cast and join preserve bytes."""
    table = _json_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(table, token_id)).cast("array<string>"),
        "",
    ).cast("binary")


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes. A null array returns null, and null or unknown ids are skipped."""
    tokens = {rank: token for token, rank in ranks.items()}
    return _concat_pieces(
        ids, [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
    )


def as_uint32(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Serialize ids as little-endian unsigned 32-bit integers, the usual layout of a token file."""
    return _concat_pieces(
        ids, [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]
    )
