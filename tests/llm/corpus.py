"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import table

SYLLABLES = {
    "en": "th er an in ing tion wh ly ou st ed ble".split(),
    "de": "sch ung keit ver ei ü ß tz ach pf ge lich".split(),
    "el": "και το να με σε πο λη μα ρος της ου δι".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two\twords\n",
    "  padded  and   spaced　 \u0085x\x1c y  ",
    "nul\x00 \x00 and 😋😋 emoji, ＯＫ, İ, 中文 and 12,345.67!!",
    "﻿marked\r\n\r\nlines\r\n",
    "before <|endoftext|> after",
    "a" * 5_000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score ids length start end kept digest salt node label key rank tree secrets starts n_words text_hash target "
    "sections word count component_id selected offset pool number first _fields _starts _number _lexicon _own_key "
    "_FOUND_DIGEST _digest a.b"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ".\n"), (17, 2, 1))[0] for word in words
    ).rstrip()


def with_typos(text: str, seed: int, n_words: int) -> str:
    """Return the text with a typo added to ``n_words`` randomly chosen words."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_words):
        words[i] += f"x{seed}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return table(
        spark,
        "doc_id bigint, text string",
        *zip(ids or range(len(texts)), texts, strict=True),
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        ),
    )


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]
