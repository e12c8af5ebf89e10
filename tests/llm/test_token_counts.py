import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platewise.llm.queries import count_paragraph_tokens
from platewise.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    count_by_field,
    count_by_paragraph,
)
from tests.comparing import rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SECTIONED_SCHEMA = "doc_id bigint, text string, parts array<struct<section: int, start: int, end: int>>"


def share(rule: str, token_span: tuple[int, int], start: int, end: int) -> float:
    token_start, token_end = token_span
    positions = {
        "first": [token_start],
        "last": [token_end - 1],
        "majority": [(token_start + token_end - 1) // 2],
    }.get(rule, range(*token_span))
    return sum(start <= position < end for position in positions) / len(positions)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_counts_match_reference_interval_join_on_token_offsets(
    spark, tokenizer, tokenizer_path, rule
):
    rng, docs, expected = random.Random(4), [], []
    for doc_id, text in enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 40),
            generate_text(1, 40, "el"),
            "😋é中" * 9,
        ]
    ):
        token_spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        section_spans = [
            sorted(rng.choices(range(len(text or "") + 1), k=2)) for _ in range(30)
        ]
        docs.append(
            (
                doc_id,
                text,
                [(section, *span) for section, span in enumerate(section_spans)],
            )
        )
        for section, (start, end) in enumerate(section_spans):
            n_boundary_tokens = sum(
                0 < share("proportional", token_span, start, end) < 1
                for token_span in token_spans
            )
            n_tokens = pytest.approx(
                sum(share(rule, token_span, start, end) for token_span in token_spans),
                abs=1e-6,
            )
            expected.append(
                (
                    doc_id,
                    section,
                    start,
                    end,
                    n_tokens,
                    n_boundary_tokens,
                    len(token_spans),
                )
            )
    assert (
        rows(
            attribute_tokens(
                table(spark, SECTIONED_SCHEMA, *docs),
                F.col("parts"),
                tokenizer_path,
                rule,
            )
        )
        == expected
    )


def test_paragraph_counts_sum_to_document_totals(spark, tokenizer, tokenizer_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    counts_df = count_by_paragraph(
        with_conflicting_columns(documents(spark, texts)), tokenizer_path
    )
    totals_df = counts_df.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.expr("sum(end - start) AS n_chars")
    )
    assert rows(totals_df) == [
        (doc_id, len(tokenizer.encode(text or "")), len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_token_spanning_two_fields_follows_attribution_rule(spark, tokenizer_path):
    records_df = table(
        spark,
        "doc_id bigint, title string, body string",
        (1, "Hello", "world again"),
        (2, None, None),
    )

    def collect_counts(rule: str) -> list[tuple]:
        counts_df = count_by_field(
            records_df, ["title", "body"], tokenizer_path, " ", rule
        )
        return rows(counts_df, "doc_id", "section", "n_tokens")

    assert collect_counts("majority") == [
        (1, "body", 2),
        (1, "title", 1),
        (2, "body", 0),
        (2, "title", 1),
    ]
    assert collect_counts("first")[:2] == [(1, "body", 1), (1, "title", 2)]
    with pytest.raises(ValueError, match="rule must be"):
        collect_counts("nearest")


def test_handles_invalid_sections_and_empty_table(spark, tokenizer_path):
    edge_case_rows = [
        (None, "a b c", [(0, -5, 99), (1, None, None), (2, 4, 1), None])
    ] * 2 + [(1, "a", None), (2, "a", [])]
    counts_df = attribute_tokens(
        table(spark, SECTIONED_SCHEMA, *edge_case_rows), F.col("parts"), tokenizer_path
    )
    expected = [(None, 0, 5, 3), (0, 0, 5, 3), (1, 0, 5, 3), (2, 4, 4, 0)]
    assert rows(counts_df, "section", "start", "end", "n_tokens") == [
        row for row in expected for _ in range(2)
    ]
    assert rows(count_by_paragraph(documents(spark, []), tokenizer_path)) == []


def test_query_matches_tokenizer_on_sample_data(spark, sample_folder, tokenizer):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    totals_df = (
        count_paragraph_tokens(spark, sample_folder)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n"))
    )
    assert rows(totals_df) == sorted(
        (doc["doc_id"], len(tokenizer.encode(doc["text"]))) for doc in docs
    )
