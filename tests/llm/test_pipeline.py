"""Tests for the corpus pipeline, where each stage processes the previous stage's output."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from shiftledger.llm.sharing import stored
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text

QUESTION = generate_text(random.Random(12), 30)


def write_corpus(data_dir, docs_df):
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path, capsys):
    rng = random.Random(13)
    clean_texts = [generate_text(rng, 300) for _ in range(30)]
    dirty_texts_by_id = {
        100: generate_text(rng, 300).replace(" ", "### "),
        101: clean_texts[0],
        102: clean_texts[1] + " and a little more",
        103: f"{generate_text(rng, 200)} {QUESTION} {generate_text(rng, 200)}",
        # Synthetic email address.
        104: generate_text(rng, 300) + " someone@example.com",
    }
    rows = [
        (n, text, "en", "web")
        for n, text in [*enumerate(clean_texts), *dirty_texts_by_id.items()]
    ]
    data_dir = write_corpus(tmp_path, documents(spark, rows + make_edge_case_rows()))

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs_df = to_multiset(docs_df, "doc_id"), stored(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = {
            doc_id for (doc_id,) in ids_before - to_multiset(docs_df, "doc_id")
        }
    assert dropped_ids == {
        "quality": {100, *range(1000, 1006), None},
        "near_duplicates": {101, 102, 1010, None},
        "decontamination": {103},
        "personal_data": set(),
    }
    redacted_row = docs_df.filter("doc_id = 104").first()
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert to_multiset(mixed_df) == to_multiset(
        corpus_pipeline.mix(spark, docs_df, data_dir)
    )
    mixed_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents(spark, []))
        ).collect()
        == []
    )
