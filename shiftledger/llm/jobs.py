"""Predefined corpus reports, each taking a SparkSession and a data directory.

The directory contains ``documents`` and, as needed, ``pages``, ``benchmark`` and ``labels``, each
as ``<name>.parquet``. Texts and spans are reported as digests, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm import chat, pii
from shiftledger.llm.decontamination import flag_contaminated
from shiftledger.llm.jaccard_join import SimilarityConfig, find_similar_groups
from shiftledger.llm.mixing import allocate_copies, round_robin_weights
from shiftledger.llm.quality import STATISTICS, evaluate_quality
from shiftledger.llm.repeats import remove_repeats
from shiftledger.llm.token_counts import count_tokens, tokenizer_path
from shiftledger.llm.toxicity import learn_lexicon, score_toxicity
from shiftledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from shiftledger.operators.frames import create_constant_df

TOKENIZER, TOKEN_LIMIT = "byte_bpe_50k.json", 512
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS = 5
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# DuckDB equivalent of ``url_verdict_report``, written as a plain join.
URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT row_number() OVER () AS place, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of the high-confidence kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii")).alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed and kept per document when deduplicating passages of 50+ bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte and token counts per document, flagging those over the 512-token limit."""
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, matched rule and verdict under ``URL_RULES``."""
    rules = create_constant_df(
        spark, "host STRING, path STRING, verdict STRING", URL_RULES
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard >= 0.9 on three-word shingles)."""
    groups = find_similar_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(width=3, threshold=0.9)
    )
    return groups.select(
        "key.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def chat_example_report(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then summarize their parsed turns and target text."""
    template = chat.ChatTemplate()
    examples = chat.expand_conversations(turns, template)
    examples = examples.withColumn(
        "turns", F.when(F.col("is_last"), template.read_turns(F.col("text")))
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed = examples.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("turns_read"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("n_turns", chat.extract_target_text(template).alias("text")).alias(
            "reply"
        ),
        F.length("text").alias("length"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("length").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with round-robin source weights 1, 2, 3."""
    allocated = allocate_copies(
        read_corpus_table(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality statistics, filter result and distance from its group norm."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select(
        "key.doc_id", *STATISTICS, "base_failed", "kept", "distance"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, using a lexicon trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark item count and containment."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(read_corpus_table(spark, data_dir), benchmark)
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return flagged.select("doc_id", "contaminated", n_items, "containment")
