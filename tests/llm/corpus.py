"""Small test corpora. All text is synthetic, including the malformed and toxic samples."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        [("doc_id", pa.int64())]
        + [(name, pa.string()) for name in ("text", "lang", "source")]
        + [("n_chars", pa.int64())]
    ),
    "labels": pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    ),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "pages": pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    ),
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "version",
    "facts",
    "listed",
    "row",
    "salt",
    "digest",
    "words",
    "Score",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "12 34 !!",
    "ΟΔΟΣ İstanbul ǅ ﬁn Ⱥ é é Straße ẞ",
    "no break   line　 wide \x85 next\x1f unit\x00nul",
    "日本語のテキスト 😀👩‍👩‍👧 ²³ ٣",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>\n<|endoftext",
    "it's we'LL  don't 's'' \n\n x",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "go go go go go go #1 <b>|</b> 5% $ & *",
    "﻿\nend\n",
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate deterministic random text that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Sequence[int], prefix: str = "zz") -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    table = pa.Table.from_pylist(
        _rows_to_dicts("documents", rows), SCHEMAS["documents"]
    )
    return spark.createDataFrame(table.select(["doc_id", "text"])).coalesce(3)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate IDs and rows, and a very long text and word."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "ab" * 1_500,
        *(generate_text(seed, 40) for seed in range(1, 21)),
    ]
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[-1], rows[-1], (rows[-2][0], generate_text(30, 40), None, None, None)]
    rows += [
        (None, generate_text(31, 40), "aa", "web", 1),
        (None, None, None, None, None),
    ]
    labels = [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(30)]
    return {
        "documents": rows,
        "labels": [
            *labels,
            labels[3],
            (4, 1, 1),
            (None, 1, 1),
            (31, None, None),
            (999, 0, 0),
        ],
        "benchmark": [
            *[(1, generate_text(5, 40))] * 2,
            (None, generate_text(6, 20)),
            (2, None),
            (3, ""),
        ],
        "pages": [*[(1, "a", "<p>Hello</p>")] * 2, (None, None, None), (2, "", "")],
    }


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all four tables with extra conflicting columns. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(_rows_to_dicts(name, tables.get(name, [])), schema)
        for column in (
            *CONFLICTING_COLUMNS,
            "removed",
            "held_out",
            "n_tokens",
            "lang_pred",
        ):
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _rows_to_dicts(table_name: str, rows: Sequence[tuple]) -> list[dict]:
    return [dict(zip(SCHEMAS[table_name].names, row)) for row in rows]
