"""Document conventions shared by all operators in this package.

- Null text is treated as an empty string.
- A document is keyed by its id and a hash of its text, so ids may be duplicated or null.
  Rows with the same key get the same result, and reports include one row for each of them.
- Reports ignore extra columns. Functions that return documents preserve extra columns of any name,
  except that an output column overwrites an input column with the same name.
- Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.sharing import stored
from shiftledger.operators.joins import broadcast_if_small

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Build ``key``, a struct of ``doc_id`` and ``text_hash``. Joins on it are null-safe."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text_hash, text)``, the flat schema passed to Python tasks."""
    return docs.select(document_key(), text_or_empty()).select("key.*", "text")


def key_from_parts() -> Column:
    """Rebuild the ``document_key`` struct from the ``doc_id`` and ``text_hash`` columns."""
    return F.struct("doc_id", "text_hash").alias("key")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded_keys``."""
    return _join_on_document_key(docs, excluded_keys, "left_anti").select("row.*")


def select_distinct_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is in ``selected_keys``, deduplicated by key."""
    return (
        _join_on_document_key(docs, selected_keys, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_df = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_df.join(
        broadcast_if_small(stored(keys.select("key").distinct())), "key", how
    )
