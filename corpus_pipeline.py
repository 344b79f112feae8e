"""From raw documents to a training mix, in five stages.

Each stage takes a SparkSession, the previous stage's output documents, and the input directory.
All stages except the last preserve the input columns.

    python corpus_pipeline.py /corpus /corpus/training_mix
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.decontamination import drop_contaminated
from shiftledger.llm.jaccard_join import drop_near_duplicates
from shiftledger.llm.jobs import SOURCE_WEIGHTS, read_corpus_table
from shiftledger.llm.mixing import mix_sources, round_robin_weights
from shiftledger.llm.pii import redact_personal_data
from shiftledger.llm.quality import drop_low_quality
from shiftledger.llm.sharing import stored
from shiftledger.operators.staging import scratch_scope
from shiftledger.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's 5-word shingles."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign source weights 1, 2, 3 round-robin and resample the documents to match."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training mix, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the training mix and clean up intermediate files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
