"""Count tokens per document without encoding full documents.

A tokenizer splits text into pre-tokens, roughly words, and never merges across their boundaries.
The token count of each distinct pre-token is therefore computed once for the whole corpus, joined
to each document's pre-token frequencies, and summed.

The most frequent pre-tokens are looked up in a size-limited broadcast. Only the rare ones are
shuffled, which also avoids skew from hot keys.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shiftledger.llm.arrays import split_text_batches
from shiftledger.llm.documents import keyed_texts
from shiftledger.llm.sharing import broadcast_model, stored
from shiftledger.llm.vocabularies import Vocabulary, create_vocabulary_loader

BROADCAST_BYTES = 32 << 20

_ENTRY_OVERHEAD_BYTES = 80
_PRE_TOKENS_PER_FLUSH = 500_000
# Each document has one row per rare pre-token, plus a summary row that totals the frequent ones.
_FREQUENCIES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "pre_token": pa.string(),
        "occurrences": pa.int64(),
        "document": pa.struct({"n_bytes": pa.int64(), "common_tokens": pa.int64()}),
    }
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, matching the tokenizer's own count.

    ``tokenizer_file`` is read on the driver and must be supported by ``create_vocabulary_loader``.
    No BOS or EOS token is added, and there is no truncation or padding. A special token in the text
    counts as one token for ``.json`` files and as plain text otherwise. Null or empty text has zero
    tokens.
    """
    sc = docs.sparkSession.sparkContext
    get_loader = broadcast_model(
        docs.sparkSession, create_vocabulary_loader(tokenizer_file)
    )

    def load_vocabulary() -> Vocabulary:
        return get_loader()()

    texts = keyed_texts(docs)
    piece_counts = stored(_pieces_per_pre_token(texts, load_vocabulary))
    frequent_broadcast = sc.broadcast(
        _collect_frequent_pre_tokens(piece_counts, broadcast_bytes)
    )

    def compute_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split = load_vocabulary().split
        for batch in split_text_batches(batches):
            yield _count_pre_tokens(batch, split, frequent_broadcast.value)

    frequencies = texts.mapInArrow(
        compute_frequencies, from_arrow_schema(_FREQUENCIES_SCHEMA)
    )
    joined = frequencies.join(
        piece_counts.select("pre_token", "pieces"), "pre_token", "left"
    )
    token_count = F.coalesce(
        "document.common_tokens", F.col("occurrences") * F.col("pieces")
    )
    totals = joined.groupBy("doc_id", "text_hash").agg(
        F.max("document.n_bytes").alias("n_bytes"),
        F.count("document").alias("rows"),
        F.sum(token_count).alias("tokens"),
    )
    exploded = totals.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "doc_id", "n_bytes", F.expr("tokens div rows").alias("n_tokens")
    )


def _pieces_per_pre_token(
    texts: DataFrame, load_vocabulary: Callable[[], Vocabulary]
) -> DataFrame:
    """Return ``(pre_token, documents, pieces)`` for each distinct pre-token in the corpus."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = load_vocabulary().split
        doc_counts = Counter()
        for batch in split_text_batches(batches):
            for text in batch["text"].to_pylist():
                doc_counts.update(set(split(text)))
            if len(doc_counts) >= _PRE_TOKENS_PER_FLUSH:
                yield _document_counts_to_batch(doc_counts)
        yield _document_counts_to_batch(doc_counts)

    @F.arrow_udf("int")
    def count_pieces_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_pieces = load_vocabulary().pieces
        for batch in batches:
            yield pa.array(map(count_pieces, batch.to_pylist()), pa.int32())

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "pre_token string, documents long"
    )
    doc_frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("documents").alias("documents")
    )
    return doc_frequencies.withColumn("pieces", count_pieces_udf("pre_token"))


def _document_counts_to_batch(doc_counts: Counter) -> pa.RecordBatch:
    columns = [
        pa.array(list(doc_counts), pa.string()),
        pa.array(doc_counts.values(), pa.int64()),
    ]
    doc_counts.clear()
    return pa.record_batch(columns, ["pre_token", "documents"])


def _collect_frequent_pre_tokens(
    piece_counts: DataFrame, max_bytes: int
) -> dict[str, int]:
    """Collect piece counts for the top pre-tokens by document frequency, up to ``max_bytes``."""
    bucket = F.floor(F.log2("documents") * 4)
    size = F.sum(F.octet_length("pre_token") + _ENTRY_OVERHEAD_BYTES)
    min_bucket = None
    for bucket_id, bucket_bytes in sorted(
        piece_counts.groupBy(bucket).agg(size).collect(), reverse=True
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            break
        min_bucket = bucket_id
    frequent = piece_counts.where(bucket >= F.lit(min_bucket)).toArrow()
    return dict(zip(frequent["pre_token"].to_pylist(), frequent["pieces"].to_pylist()))


def _count_pre_tokens(
    batch: pa.RecordBatch, split: Callable, frequent_piece_counts: dict[str, int]
) -> pa.RecordBatch:
    rows = []
    for doc_id, text_hash, text in zip(
        *(column.to_pylist() for column in batch.columns)
    ):
        common_tokens = 0
        for pre_token, occurrences in Counter(split(text)).items():
            if (piece_count := frequent_piece_counts.get(pre_token)) is None:
                rows.append((doc_id, text_hash, pre_token, occurrences, None))
            else:
                common_tokens += occurrences * piece_count
        # The summary row does not need a match in the join, so salt its join key to avoid skew.
        salted_key = f"{doc_id} {text_hash % 1000}"
        rows.append(
            (doc_id, text_hash, salted_key, 0, (len(text.encode()), common_tokens))
        )
    return pa.record_batch(list(map(list, zip(*rows))), schema=_FREQUENCIES_SCHEMA)
