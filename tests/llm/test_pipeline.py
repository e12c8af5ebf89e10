"""End-to-end pipeline tests on a synthetic corpus. The only credential in it is fake."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from platewise.llm.rows import store
from tests.comparing import rows, table
from tests.llm.corpus import generate_text, with_typos

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 150, ("en", "de")[doc_id % 2]) for doc_id in range(12)
}
PASSAGE = generate_text(50, 70)
RAW_TEXTS = CLEAN_TEXTS | {
    20: None,
    21: "12345 !!!",
    22: "这是另一种文字",
    23: CLEAN_TEXTS[0],
    24: with_typos(CLEAN_TEXTS[2], 1, 1),
    25: f"{generate_text(51, 90)} {PASSAGE}",
    26: f"{PASSAGE} {generate_text(52, 90)}",
    27: f"{generate_text(53, 90)} password = hunter2hunter2 {generate_text(54, 20)}",
    28: generate_text(55, 3_000),
}
EXPECTED_TEXTS = CLEAN_TEXTS | {
    25: RAW_TEXTS[25],
    26: generate_text(52, 90),
    27: RAW_TEXTS[27].replace("hunter2hunter2", "<SECRET>"),
    28: RAW_TEXTS[28],
}


def make_corpus_df(spark, texts: dict):
    def make_row(doc_id: int, text: str | None) -> tuple:
        return (
            doc_id,
            text,
            ("en", "de")[doc_id % 2] if doc_id in CLEAN_TEXTS else None,
            None,
            text and len(text),
        )

    return table(spark, SCHEMA, *map(make_row, texts, texts.values()))


def decoded(packed, tokenizer) -> dict[int, str]:
    ids_by_doc = defaultdict(list)
    for doc_id, _, piece in rows(packed, "doc_id", "piece", "ids"):
        ids_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


@pytest.mark.parametrize("texts", [{}, CLEAN_TEXTS], ids=["empty", "clean"])
def test_pipeline_preserves_clean_documents(spark, tokenizer, tmp_path, texts):
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert decoded(corpus_pipeline.run(spark, str(tmp_path)), tokenizer) == texts
