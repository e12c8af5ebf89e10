"""Language identification by cross-parsing (Ziv and Merhav 1993).

Each language has a reference text, stored as a suffix automaton. A document is parsed greedily into
the longest phrases that occur in the reference. The predicted language needs the fewest phrases, after
normalizing for reference text size. Prediction is a single pass with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.batches import TextBuffer, sizes_to_offsets, row_slices, segment_sums
from platewise.llm.rows import store, with_struct_fields
from platewise.operators.ranking import top_per_group

UNDETERMINED = "und"

# Texts are split into chunks of this many bytes for vectorized parsing. Each chunk starts a new phrase.
CHUNK_BYTES = 256

# Bits to encode a phrase's length or literal byte, on top of the bits for its position in the reference text.
PHRASE_BITS = 8

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_EDGE_DTYPE = np.dtype([("state", "<i4"), ("byte", "u1"), ("target", "<i4")])
_PARSING_BATCH_BYTES = 4 * 2**20


class SuffixAutomaton(NamedTuple):
    """The suffix automaton of a language's reference text of length ``n_bytes``. State 0 is the empty match."""

    lang: str
    n_bytes: int
    n_states: int
    edges: bytes


def _normalize_texts(texts: pa.Array) -> TextBuffer:
    """Lowercase the texts and collapse each run of ASCII non-letters to one space, dropping leading runs."""
    data, offsets = TextBuffer.of(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_letter = data != _SPACE
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    return TextBuffer(
        data[keep_mask], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


def build_suffix_automaton(lang: str, reference: bytes) -> SuffixAutomaton:
    """Build the automaton online (Blumer et al. 1985). It has at most two states and three edges per byte."""
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = next_state = transitions[state][byte]
        if max_len[next_state] > max_len[state] + 1:
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_len.append(max_len[state] + 1)
            suffix_link[last] = suffix_link[next_state] = clone = len(transitions) - 1
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return SuffixAutomaton(
        lang, len(reference), len(transitions), np.array(edges, _EDGE_DTYPE).tobytes()
    )


def _bottom_k_per_language(texts: DataFrame, k: int, max_languages: int) -> DataFrame:
    """Return the ``k`` smallest distinct values of the ``draw`` hash per ``lang``.

    Each bit length covers as many hashes as all shorter ones combined. Prefiltering with a histogram of
    bit lengths therefore leaves at most about ``2 * k`` rows to rank, however skewed the languages are.
    """
    bit_length = F.length(F.bin(F.col("draw").bitwiseXOR(-(2**63))))
    hashes = store(texts.select("lang", "draw").distinct()).withColumn(
        "magnitude", bit_length
    )
    n_lower = F.sum("count").over(
        Window.partitionBy("lang").orderBy("magnitude")
    ) - F.col("count")
    needed_bins = (
        hashes.groupBy("lang", "magnitude")
        .count()
        .withColumn("needed", n_lower < k)
        .filter("needed")
    )
    upper_bounds = store(
        needed_bins.groupBy("lang").agg(F.max("magnitude").alias("ceiling"))
    )
    if (n_languages := upper_bounds.count()) > max_languages:
        raise ValueError(
            f"there are {n_languages} languages; raise max_languages above {max_languages} to learn them"
        )
    candidates = hashes.join(F.broadcast(upper_bounds), "lang").filter(
        "magnitude <= ceiling"
    )
    return top_per_group(candidates.select("lang", "draw"), "lang", ["draw"], k)


def fit_languages(
    labeled_docs: DataFrame,
    sample_docs: int = 1_000,
    specimen_bytes: int = 2**16,
    max_languages: int = 128,
) -> list[SuffixAutomaton]:
    """Fit one automaton per ``lang`` on a bounded sample of the labeled rows that contain a letter.

    A language's reference text is up to ``specimen_bytes`` of distinct lines, sampled by hash from
    ``sample_docs`` of its distinct texts. Duplicates and boilerplate therefore count once, and neither ids
    nor row order matter. The model uses at most 27 times ``specimen_bytes`` per language, and is empty if
    there are no valid rows. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    valid_docs = labeled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    texts = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    sampled_hashes = _bottom_k_per_language(texts, sample_docs, max_languages)
    cutoffs = store(sampled_hashes.groupBy("lang").agg(F.max("draw").alias("cutoff")))
    lines = (
        texts.join(F.broadcast(cutoffs), "lang")
        .filter("draw <= cutoff")
        .select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(r"[^\n]{1,500}"), 0)).alias(
                "line"
            ),
        )
        .filter(F.col("line").rlike(_LETTER))
        .distinct()
    )
    preceding_rows = (
        Window.partitionBy("lang")
        .orderBy(F.xxhash64("line"), "line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_with_offsets = lines.withColumn(
        "at",
        F.coalesce(F.sum(F.octet_length("line") + 1).over(preceding_rows), F.lit(0)),
    )

    def fit_automaton(group: pa.Table) -> pa.Table:
        reference = _normalize_texts(
            pa.array([" ".join(group.sort_by("at")["line"].to_pylist())])
        ).data[:specimen_bytes]
        return pa.Table.from_pylist(
            [
                build_suffix_automaton(
                    group["lang"][0].as_py(), reference.tobytes()
                )._asdict()
            ]
        )

    automata = (
        lines_with_offsets.filter(F.col("at") < specimen_bytes)
        .groupBy("lang")
        .applyInArrow(
            fit_automaton, "lang string, n_bytes bigint, n_states bigint, edges binary"
        )
    )
    return sorted(SuffixAutomaton(*row) for row in automata.collect())


def _count_phrases(automaton: SuffixAutomaton, chunks: np.ndarray) -> np.ndarray:
    """Count the greedy longest matches in each column of ``chunks``, where byte 0 is padding.

    A transition table entry is twice the offset of the next state's row, plus 1 if a phrase starts. A byte
    missing from the reference text is a phrase by itself and leads to an extra state with no outgoing edges.
    """
    edges = np.frombuffer(automaton.edges, _EDGE_DTYPE)
    root_edges = edges[edges["state"] == 0]
    byte_to_symbol = np.ones(256, np.int32)
    byte_to_symbol[0], byte_to_symbol[root_edges["byte"]] = (
        0,
        np.arange(len(root_edges)) + 2,
    )
    n_symbols = len(root_edges) + 2
    no_match_entry = 2 * n_symbols * automaton.n_states
    restart_row = np.array(
        [
            no_match_entry,
            no_match_entry + 1,
            *(2 * n_symbols * root_edges["target"] + 1),
        ],
        np.int32,
    )
    transitions = np.tile(restart_row, automaton.n_states + 1)
    transitions[edges["state"] * n_symbols + byte_to_symbol[edges["byte"]]] = (
        2 * n_symbols * edges["target"]
    )
    entries = np.full(chunks.shape[1], no_match_entry, np.int32)
    phrase_counts = np.zeros(chunks.shape[1], np.int32)
    for current_bytes in chunks:
        entries = transitions.take((entries >> 1) + byte_to_symbol.take(current_bytes))
        phrase_counts += entries & 1
    return phrase_counts


def cross_entropies(model: Sequence[SuffixAutomaton], texts: pa.Array) -> np.ndarray:
    """Estimate the cross-entropy, in bits per byte, of each text (row) against each language (column)."""
    data, offsets = _normalize_texts(texts)
    sizes = np.diff(offsets)
    padding = -sizes % CHUNK_BYTES
    data_mask = np.repeat(
        np.tile([True, False], len(sizes)), np.column_stack([sizes, padding]).ravel()
    )
    padded = np.zeros(len(data_mask), np.uint8)
    padded[data_mask] = data
    chunks = np.ascontiguousarray(padded.reshape(-1, CHUNK_BYTES).T)
    chunk_offsets = sizes_to_offsets(sizes + padding) // CHUNK_BYTES
    bits = np.empty((len(sizes), len(model)))
    for lang_idx, automaton in enumerate(model):
        phrase_counts = segment_sums(_count_phrases(automaton, chunks), chunk_offsets)
        bits[:, lang_idx] = (
            phrase_counts
            * (math.log2(automaton.n_bytes) + PHRASE_BITS)
            / np.maximum(sizes, 1)
        )
    return bits


def identify_language(docs: DataFrame, model: Sequence[SuffixAutomaton]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from the full ``text`` only.

    Predicts the language with the lowest cross-entropy, breaking ties by name. The score, from 0 to 1, is the
    fraction of bits saved over the next best language or raw bytes, whichever is cheaper. A text that is null
    or has no letters gets ``und`` with score 0 and null bits, as does every text if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in sorted(model)]
    )

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [SuffixAutomaton(*fields) for fields in broadcast_model.value]
        labels = pa.array([*(automaton.lang for automaton in automata), UNDETERMINED])
        for texts in batches:
            bits = np.full((len(texts), len(automata) + 2), np.inf)
            for rows in row_slices(texts, _PARSING_BATCH_BYTES):
                bits[rows, : len(automata)] = cross_entropies(automata, texts[rows])
            best, second_best = np.sort(bits)[:, :2].T
            is_unknown = (best == 0) | np.isinf(best)
            margin = 1 - best / np.where(is_unknown, 8, np.minimum(second_best, 8))
            columns = {
                "lang_pred": labels.take(
                    np.where(is_unknown, len(automata), bits.argmin(axis=1))
                ),
                "score": pa.array(np.where(is_unknown, 0, np.maximum(0, margin))),
                "bits_per_byte": pa.array(best, mask=is_unknown),
            }
            yield pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        docs, predict(F.when(F.col("text").rlike(_LETTER), F.col("text")))
    )


def is_recognized(max_bits_per_byte: float = 8.0) -> Column:
    """Check whether a scored text is in a trained language. By default, it must cost no more than raw bytes."""
    return F.coalesce(F.col("bits_per_byte") <= max_bits_per_byte, F.lit(False))
