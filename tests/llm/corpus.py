"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelworks.llm.tokens import Vocabulary
from reelworks.sources.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "checksum",
    "key",
    "group",
    "range",
    "item",
    "bin",
    "draw",
    "spans",
    "cut",
    "guess",
    "copy",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame, padding omitted trailing columns with nulls."""
    return create_local_df(
        spark, [(*row, *[None] * (4 - len(row))) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, "dotted.name")
    )


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def build_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, all whitespace types, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_row = (first_id, generate_random_text(rng, 60), "en", "web")
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        "a\xa0b c\x1cd\x85e É 😀",
        generate_random_text(rng, 30_000),
    ]
    rows = [
        (first_id + offset, text, "en", "web")
        for offset, text in enumerate(texts, start=1)
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id, generate_random_text(rng, 50), None, None),
        (None, generate_random_text(rng, 40), "en", ""),
        (None,) * 4,
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_token_ids(text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the end-of-text token id."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(Vocabulary.load().definition)
