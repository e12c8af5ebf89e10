"""Small test tables. All names, reviews and malformed files here are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platewise.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

CUISINES = (
    "taco tacos salsa burrito spicy nachos lime".split(),
    "pizza pizzas pasta basil baked crust olives".split(),
    "sushi noodle noodles broth ginger rolled miso".split(),
)
_FILLER_WORDS = "the the a and was we ordered waiting running happily generalizations It's don't hot/cold".split()
_TYPOS = "teh piza tcao slasa noodel runing gigner zzzzqq café 123 !!! ＯＫ 😋 a\u00a0b x\x0by back\\slash".split(
    " "
)
_EDGE_CASE_STARS = (
    None,
    "",
    " 5",
    "4 ",
    "\t5",
    "5\n",
    "4.0",
    "3.0",
    "3.5",
    "10",
    "0",
    "-1",
    "NaN",
    "4,5",
    "5.",
    ".5",
    "1e1",
    "04",
)
_EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "!!! 42",
    '"',
    '""',
    "\\",
    'a "b", c\r\nd\re\n',
    " padded ",
    "null",
    "review_id",
    "q" * 300,
    "K İ",
)

REVIEW_HEADER = "review_id,user_id,business_id,stars,text,posted_at"
BUSINESS_HEADER = "business_id,name,city,is_open,categories"


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as a directory of two Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                arrow_table(name, tables.get(name, [])[part::2]),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def _reviews(rng: random.Random) -> list[tuple]:
    rows = []

    def add_review(
        user_id: str | None,
        business_index: int | None,
        stars: str | None,
        text: str | None = ...,
        copies: int = 1,
    ) -> None:
        if text is ...:
            word_pools = (
                CUISINES[(business_index or 0) % 3],
                CUISINES[len(rows) % 3],
                _FILLER_WORDS,
                _TYPOS,
            )
            text = " ".join(
                rng.choice(rng.choices(word_pools, (12, 0.03, 6, 0.5))[0])
                for _ in range(rng.randint(1, 6))
            )
        posted_at = datetime(2021, 1, 1) + timedelta(days=rng.randrange(4 * 365))
        received_at = posted_at + timedelta(hours=rng.choice((0, 1, 24, 25, 2000)))
        business_id = None if business_index is None else f"b{business_index}"
        rows.extend(
            [
                (
                    len(rows) * 7 + 1,
                    user_id,
                    business_id,
                    stars,
                    text,
                    posted_at if len(rows) % 50 else None,
                    received_at,
                )
            ]
            * copies
        )

    for user_index, n_positive_reviews in enumerate(
        (100, 100, 100, 100, 100, 101, 99, 140)
    ):
        for _ in range(n_positive_reviews):
            add_review(
                f"U{user_index}",
                user_index % 3 + 3 * rng.randrange(2, 6),
                rng.choice("45"),
            )
    for business_index, n_reviews in enumerate((2600, 1000, 1000, 1010, 1000, 999)):
        for _ in range(n_reviews):
            add_review(
                rng.choice(("busy", f"u{business_index % 3 + 3 * rng.randrange(30)}")),
                business_index,
                rng.choice("12345"),
            )
    for business_index in range(20, 70):
        for _ in range(3):
            add_review(
                f"u{business_index % 3 + 3 * rng.randrange(30)}",
                business_index,
                rng.choice("345"),
            )
    for stars in _EDGE_CASE_STARS:
        add_review("ü", 6, stars)
    for text in _EDGE_CASE_TEXTS:
        add_review("b1", 7, "5", text, copies=2)
    for user_id, business_index in (
        (None, 8),
        ("", 8),
        ("stranger", 8),
        ("u1", None),
        ("u1", 999),
        (None, None),
    ):
        add_review(user_id, business_index, "5")
    for business_index in range(70, 76):
        add_review(f"twin{business_index}", business_index, "5", "lime olives miso")
    add_review("silent", 76, "5", None)
    add_review("repeater", 18, "4", copies=2300)
    rng.shuffle(rows)
    return rows


def _businesses() -> list[tuple]:
    cities = ("Avon", " avon ", "BRAY", "Élan", "élan", None, " ")
    rows = [
        (f"b{i}", f'Café "No. {i % 9}", Ltd', cities[i % 7], "1", "Food;Restaurants")
        for i in range(80)
    ]
    rows[10:15] = [
        ("b10", None, "Avon", "0", "Restaurants"),
        ("b11", "", "Avon", " 1", "Restaurants"),
        ("b12", "Lower\nCase", "Bray", "1", "restaurants"),
        ("b13", "Blank", "Bray", "1", None),
        ("b14", "Pots", "Bray", "1", "Restaurant Supplies"),
    ]
    return [
        *rows,
        rows[0],
        ("b1", "", "Zed", "0", None),
        ("b2", None, None, None, None),
        ("b10", "Open", "", "1", "Gyms"),
    ]


def _deliveries(contents: list[str | None]) -> list[tuple]:
    return [
        (900 - i, datetime(2025, 1, 1 + i % 3), content)
        for i, content in enumerate(contents)
    ]


def _review_files() -> list[tuple]:
    upserts = '1,U0,b1,5,"two\nlines, ""quoted""",2024-01-01\n\n8,U0,b1,2,lowered,\n8,U1,b1,5,moved taco,\n'
    crlf = '1,U0,b2,4,"crlf\r\ninside",x\r\n\r\n"999999",new,b2,5,say "hi" \\,""\r\n015,,,,,'
    malformed = f'22,U0,b1,5,"closed" late,x\nabc,u,b,5,t,x\n,u,b,5,t,x\n{"9" * 19},u,b,5,t,x\n29,u,b\n \n'
    truncated = '36,U0,b1,5,t,x,extra\n43,U0, b1 ,5,lone\rreturn,x\n50,U0,b1,5,"cut off\n57,U0,b1,5,t,x\n'
    files = [
        f"{REVIEW_HEADER}{body}"
        for body in (
            "",
            f"\n{upserts}",
            f"\r\n{crlf}",
            f"\n{malformed}",
            f"\n{truncated}",
        )
    ]
    return _deliveries(
        [None, "", *files, f"\n{REVIEW_HEADER}\n999999,new,b3,5,sent again,\n"]
    )


def _business_files() -> list[tuple]:
    upserts = '\nb1,"""New"", Name",Avon,0,Bars\n\nb1,Last,,1,""\nb500,O"Neil\\,Bray,1,Restaurants'
    crlf = '\r\nb2,"two\nlines",Avon,1,Bars\r\n,No id,Avon,1,Bars\r\nb3,short\r\nb1,Later,Avon,1,Bars\r\n'
    malformed = '\nb4,"a"b,Avon,1,Bars\n b5 ,Padded,Avon,1,Bars\nb6,a,b,c,d,e\n'
    return _deliveries(
        [None, "", *(BUSINESS_HEADER + body for body in (upserts, crlf, malformed))]
    )


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return tables with nulls, invalid values, ties, keys around each threshold, hot keys and many duplicates."""
    review_counts = (
        None,
        "",
        " 12 ",
        "007",
        "7.0",
        "1,204",
        "-1",
        "n/a",
        "998",
        "1000",
        "1000",
        "9" * 18,
        "9" * 19,
    )
    names = ("Ada", None, "", " Bo ", '"Cy"', "Zoë")
    user_ids = [
        *(f"u{i}" for i in range(85)),
        *(f"U{i}" for i in range(1, 8)),
        "busy",
        "",
        "u1",
        "u11",
    ]
    lines = [
        None,
        "",
        "  The cat, the CAT_1; the café.",
        "taco taco salsa\tpizza\x0b😋",
        "two\nlines",
        "running noodle",
    ] * 2
    word_list = [
        None,
        "",
        "Pizza",
        " basil ",
        "ice cream",
        "don't",
        "2nd",
        "tacos",
        "pizza",
        *CUISINES[2],
        *_FILLER_WORDS,
    ]
    return {
        "reviews": _reviews(random.Random(7)),
        "businesses": _businesses(),
        "reviewers": [
            (user_id, names[i % 6], review_counts[i % 13])
            for i, user_id in enumerate(user_ids)
        ],
        "review_files": _review_files(),
        "business_files": _business_files(),
        "corpus_lines": list(enumerate(lines)),
        "word_list": [(word,) for word in word_list],
        "stop_words": [
            (word,) for word in (None, "", "The", "a", "a", "Don't", " and ")
        ],
    }
