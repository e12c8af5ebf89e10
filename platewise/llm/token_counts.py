"""Token counts per field or section, computed by tokenizing each document once.

Tokenizing sections separately gives wrong counts because tokens can cross section boundaries. Instead,
each token keeps its character span, and an interval join within the task assigns it to the sections it
overlaps. No shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.batches import sizes_to_offsets, slice_batches
from platewise.llm.coded_words import ENCODING_BATCH_BYTES
from platewise.llm.expressions import PARAGRAPH_PATTERN, let, running_totals
from platewise.llm.rows import text_or_empty
from platewise.llm.tokenizing import BatchEncoder, read_tokenizer

# Fraction of a boundary-crossing token attributed to the earlier side, given its character count on each side.
ATTRIBUTION_RULES = {
    "first": lambda before, after: np.ones(len(before)),
    "last": lambda before, after: np.zeros(len(before)),
    "majority": lambda before, after: before >= after,
    "proportional": lambda before, after: before / (before + after),
}


def _sections_from_lengths(names: Column, lengths: Column) -> Column:
    """Build consecutive sections with the given names and lengths."""

    def make_section(end: Column, index: Column) -> Column:
        return F.struct(
            names[index].alias("section"),
            (end - lengths[index]).alias("start"),
            end.alias("end"),
        )

    return F.transform(running_totals(lengths), make_section)


def paragraph_sections(text: Column) -> Column:
    """Return one section per line, including line feeds, numbered from 0. An empty text has one empty section."""
    lengths = F.transform(
        F.regexp_extract_all(text, F.lit(rf"{PARAGRAPH_PATTERN}|\A\z"), 0),
        lambda line: F.length(line),
    )
    return let(
        lengths,
        lambda sizes: let(
            F.sequence(F.lit(0), F.size(sizes)),
            lambda indices: _sections_from_lengths(indices, sizes),
        ),
    )


class _TokenSpans:
    """Character spans of the tokens in a batch. A token holding part of a multi-byte character spans all of it."""

    def __init__(
        self, ids: np.ndarray, char_counts: np.ndarray, starts_mid_char: np.ndarray
    ):
        self.characters_before = sizes_to_offsets(char_counts[ids])
        self._ids = ids
        self._begins_inside = starts_mid_char

    def before(
        self, boundaries: np.ndarray, rule: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count before each boundary under ``rule``, and the index of the crossing token or -1."""
        token_idx = np.searchsorted(self.characters_before[1:], boundaries, "right")
        crossed = np.flatnonzero(token_idx < len(self._ids))
        start = (
            self.characters_before[token_idx[crossed]]
            - self._begins_inside[self._ids[token_idx[crossed]]]
        )
        start, crossed = (
            start[start < boundaries[crossed]],
            crossed[start < boundaries[crossed]],
        )
        end = self.characters_before[token_idx[crossed] + 1]
        counts = token_idx.astype(float)
        crossing_idx = np.full(len(boundaries), -1)
        counts[crossed] += ATTRIBUTION_RULES[rule](
            boundaries[crossed] - start, end - boundaries[crossed]
        )
        crossing_idx[crossed] = token_idx[crossed]
        return counts, crossing_idx


def attribute_tokens(
    docs: DataFrame, sections: Column, tokenizer_path: str, rule: str = "majority"
) -> DataFrame:
    """Count each document's tokens by ``sections``, an array of ``(section, start, end)`` in code points.

    Returns one row per section: ``doc_id, section, start, end, n_tokens, n_crossing, doc_tokens``.
    ``n_crossing`` counts the tokens that cross the section's boundaries. ``rule`` assigns such a token to the
    side of its ``'first'`` or ``'last'`` character, to the side with the ``'majority'`` of its characters (the
    earlier on a tie), or to both sides (``'proportional'``), which makes ``n_tokens`` fractional. Under
    every rule, the counts sum to ``doc_tokens`` if the sections cover the text without gaps or overlaps.

    Sections may overlap or leave gaps, and are clipped to the text. A null boundary defaults to the start or end
    of the text. A null text is treated as empty, and a document without sections produces no rows. Duplicate rows
    are each counted.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {sorted(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_definition)
        continuation_bytes = bytes(range(0x80, 0xC0))
        char_counts = np.array(
            [
                len(piece.translate(None, continuation_bytes))
                for piece in encoder.pieces
            ],
            np.int16,
        )
        starts_mid_char = np.array(
            [piece != piece.lstrip(continuation_bytes) for piece in encoder.pieces]
        )
        for batch in slice_batches(batches, ENCODING_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            spans = _TokenSpans(ids, char_counts, starts_mid_char)
            flat_sections = batch["sections"].flatten()
            doc_idx = pc.list_parent_indices(batch["sections"]).to_numpy()
            doc_char_offsets = spans.characters_before[offsets]
            base = doc_char_offsets[doc_idx]
            length = np.diff(doc_char_offsets)[doc_idx]
            start = np.clip(
                pc.struct_field(flat_sections, "start").fill_null(0).to_numpy(),
                0,
                length,
            )
            end = np.clip(
                pc.coalesce(
                    pc.struct_field(flat_sections, "end"), pa.array(length)
                ).to_numpy(),
                start,
                length,
            )
            (start_count, start_token), (end_count, end_token) = spans.before(
                base + start, rule
            ), spans.before(base + end, rule)
            n_crossing = (start_token >= 0).astype(np.int64) + (
                (end_token >= 0) & (end_token != start_token)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "section": pc.struct_field(flat_sections, "section"),
                    "start": start,
                    "end": end,
                    "n_tokens": np.round(end_count - start_count, 6),
                    "n_crossing": n_crossing * (end > start),
                    "doc_tokens": np.diff(offsets)[doc_idx],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(sections, F.array()).alias("sections"),
    )
    section_type = (
        texts.schema["sections"].dataType.elementType["section"].dataType.simpleString()
    )
    counts = texts.mapInArrow(
        count_tokens,
        f"doc_id bigint, section {section_type}, start bigint, end bigint, n_tokens double, n_crossing bigint, "
        "doc_tokens bigint",
    )
    return (
        counts
        if rule == "proportional"
        else counts.withColumn("n_tokens", F.col("n_tokens").cast("bigint"))
    )


def count_by_paragraph(
    docs: DataFrame, tokenizer_path: str, rule: str = "majority"
) -> DataFrame:
    """Count tokens per paragraph by running ``attribute_tokens`` on each document's ``paragraph_sections``."""
    return attribute_tokens(
        docs, paragraph_sections(text_or_empty()), tokenizer_path, rule
    )


def count_by_field(
    records: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per field by running ``attribute_tokens`` on each record's ``fields`` joined by ``separator``.

    Each separator counts towards the preceding field, and null fields are treated as empty.
    """
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    parts = [*(F.concat(value, F.lit(separator)) for value in values[:-1]), values[-1]]
    sections = let(
        F.array(*map(F.length, parts)),
        lambda lengths: _sections_from_lengths(F.lit(list(fields)), lengths),
    )
    rendered = records.select(
        "doc_id", F.concat(*parts).alias("text"), sections.alias("sections")
    )
    return attribute_tokens(rendered, F.col("sections"), tokenizer_path, rule)
