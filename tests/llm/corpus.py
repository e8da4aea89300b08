"""Helpers for building small synthetic test corpora."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "content",
    "fingerprint",
    "start",
    "home",
    "size",
    "score",
    "label",
    "kept",
    "slot",
    "a.b",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "12 34 !?",
    "no\xa0break space\x1c",
    "İß ΣΑΣ 你好 🛒 é",
    "x" * 5_000,
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghij") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Number the given and edge-case texts from -1, then append two copies of the first row, one with a null ID."""
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS], -1),
        (-1, texts[0]),
        (None, texts[0]),
    ]


def named(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a multi-partition documents DataFrame with deliberately conflicting column names."""
    df = create_dataframe(spark, rows, f"doc_id long, text string{extra_columns_ddl}")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))).coalesce(3)
