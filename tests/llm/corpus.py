"""Small synthetic corpora and pure-Python reference versions of the operators' shared helpers."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.frames import create_constant_df
from tests.support import get_fixture_dir

DOCUMENT_COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "block group key origin row size text_hash ticket weight a.b `c`".split()
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, grouped into sentences."""
    tokens = [
        "".join(rng.choices("aeioulnrstéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize()
        for start in range(0, n_words, 9)
    )
    return ". ".join(sentences)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, empty and long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "😀 𝒳\u00a0y \x00 z",
        "x" * 70_000,
        generate_text(rng, 20_000),
    ]
    return [
        *enumerate(texts, start=first_id),
        (first_id + 10, duplicate_text),
        (first_id + 10, duplicate_text),
        (first_id + 10, generate_text(rng, 50)),
        (None, null_id_text),
        (None, None),
        (-first_id, null_id_text),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of null-padded rows, with conflicting extra columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_constant_df(spark, DOCUMENT_COLUMNS, padded_rows)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def read_fixture_rows(
    table_name: str, *columns: str, size: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a generated fixture table as row tuples."""
    arrow_table = pq.read_table(
        f"{get_fixture_dir(size)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.selectExpr(*columns or "*").collect()))


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def windows(items, width: int) -> list:
    """Return all sliding windows of ``width`` items."""
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
