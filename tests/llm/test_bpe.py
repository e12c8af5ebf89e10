import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from platewise.llm import bpe
from platewise.llm.queries import RANKS_FILE, encode_and_decode
from platewise.llm.tables import get_tokenizer_path
from tests.comparing import physical_plan, rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_in_id_order,
    documents,
    generate_text,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(get_tokenizer_path(RANKS_FILE))


def reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "lexicon_words"), [(RANKS_FILE, 300), ("byte_bpe_multi_50k.tiktoken", 0)]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, lexicon_words):
    ranks = bpe.read_ranks(get_tokenizer_path(name))
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 3_000, lang) for lang in SYLLABLES),
        *("".join(rng.choices("aaeln't 01.-\n ²Ⅷé中😋", k=80)) for _ in range(60)),
        *(
            unit * repeats
            for unit in ("a", "ab", "0", " ", "=", "😋")
            for repeats in (2, 3, 7, 1_501)
        ),
        "".join(rng.choices("etaoin", k=1_100)),
        "x" * 100_000,
        # Whitespace and control characters, followed by letters and a digit from recent Unicode versions.
        *(
            f"a{char}'s {char} {char}{char}b  {char}"
            for char in map(chr, [*range(0xA1), *range(0x2000, 0x2030), 0x3000])
        ),
        "a\u0870's \U00011f04's 1\U00016ac0's",
    ]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, texts)),
        ranks,
        lexicon_words=lexicon_words,
    )
    result = sorted(
        encoded.select(
            "doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("decoded")
        ).collect()
    )
    assert [row.ids for row in result] == reference_encoding(
        ranks
    ).encode_ordinary_batch([text or "" for text in texts])
    assert [row.decoded for row in result] == [(text or "").encode() for text in texts]


def test_encodes_duplicate_rows_with_one_udf_and_no_shuffle(spark, ranks):
    encoded = bpe.encode(documents(spark, ["a cat"] * 3, [None, 1, 1]), ranks)
    assert rows(encoded, "doc_id", "ids") == [
        (doc_id, reference_encoding(ranks).encode_ordinary("a cat"))
        for doc_id in (None, 1, 1)
    ]
    assert re.findall(r"\w*Python|\w*Exchange", physical_plan(encoded)) == [
        "ArrowEvalPython"
    ]


def test_empty_table_and_unknown_ids(spark, ranks):
    assert rows(bpe.encode(documents(spark, []), ranks)) == []
    ids = table(
        spark,
        "doc_id int, ids array<int>",
        (0, None),
        (1, []),
        (2, [64, None, -1, 10**6, 65]),
    )
    assert collect_in_id_order(
        ids.withColumn("bytes", bpe.decode(F.col("ids"), ranks)), "bytes"
    ) == [None, b"", b"ab"]


def test_query_matches_tiktoken_on_sample_data(spark, sample_folder, ranks):
    encoding, expected = reference_encoding(ranks), []
    for doc in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        ids = np.array(encoding.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(encode_and_decode(spark, sample_folder)) == sorted(expected)
