"""Score documents for toxicity with a weighted lexicon, which may be learned from labels.

Text is normalized to undo homoglyphs and digit substitutions, and one Aho-Corasick automaton finds
all terms and exception phrases in a single pass. The score is based on the matched weight per word.
"""

from __future__ import annotations

import bisect
import dataclasses
import itertools
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrays import split_text_batches
from shiftledger.llm.documents import text_or_empty
from shiftledger.llm.folding import TextNormalizer
from shiftledger.llm.sharing import broadcast_model, stored
from shiftledger.operators.joins import broadcast_if_small

# Benign phrases containing a word that is an insult in other contexts.
EXCEPTIONS = (
    "dumb waiter",
    "garbage collector",
    "jerk chicken",
    "knee jerk",
    "trash can",
)
# Smoothing added to every word count, so that one match does not dominate a very short text.
PADDING_WORDS = 20

MAX_TERMS = 50_000
# A learned term must be MIN_LIFT times as frequent in toxic texts as in clean ones, at the
# confidence level given by the z-score CONFIDENCE_Z.
CONFIDENCE_Z, MIN_LIFT = 3.0, 3.0
# In a large vocabulary, many words occur two or three times in toxic texts by chance alone.
MIN_TOXIC_USES = 4
STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_WORDS_PER_STEM = 4

_DENSITY_BANDS = 500


@dataclasses.dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term that ends in ``*`` matches as a prefix.

    Accents can distinguish words, so accented terms are accent-sensitive and unaccented terms are
    not. Matches inside one of the ``exceptions`` are ignored, and if several terms start at the same
    word, only the highest weight counts. ``threshold`` is the weight per word that scores 0.5.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.005

    def __post_init__(self):
        if self.threshold <= 0 or any(weight < 0 for weight in self.terms.values()):
            raise ValueError(
                "the threshold must be positive, and no weight may be negative"
            )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1, based only on each row's text. Null or empty text scores 0."""
    density = _toxicity_density(docs.sparkSession, lexicon)
    return docs.withColumn(
        "score", 1 - lexicon.threshold / (density + lexicon.threshold)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon({}),
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``base_lexicon`` with up to ``max_terms`` words and stems that predict toxicity.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). All labelled documents are used. Null
    ids and labels are ignored, and a document with conflicting labels counts as toxic. The threshold
    is tuned to minimize training error. If either class is missing, ``base_lexicon`` is returned
    unchanged.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    examples = docs.select("doc_id", text_or_empty())
    examples = examples.join(broadcast_if_small(doc_labels.dropna()), "doc_id").drop(
        "doc_id"
    )

    word_counts = stored(_word_counts_by_label(examples))
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return base_lexicon
    # Wilson lower bound on the fraction of a term's occurrences that are toxic. The weight is its
    # square, so that a few low-confidence terms do not add up to a high-confidence one.
    n_toxic = F.col("toxic")
    n = F.col("toxic") + F.col("clean")
    z = CONFIDENCE_Z
    lower_bound = (
        n_toxic + z**2 / 2 - z * F.sqrt(n_toxic * (1 - n_toxic / n) + z**2 / 4)
    ) / (n + z**2)
    min_toxic_rate = min(0.75, 1 / (1 + clean_total / toxic_total / MIN_LIFT))
    candidates = word_counts.unionByName(_stem_counts_by_label(word_counts))
    significant_terms = candidates.filter(
        (n_toxic >= MIN_TOXIC_USES) & (lower_bound >= min_toxic_rate)
    )
    weighted_terms = significant_terms.select("term", (lower_bound**2).alias("weight"))
    learned_terms = dict(
        weighted_terms.orderBy(F.desc("weight"), "term").take(max_terms)
    )

    lexicon = dataclasses.replace(
        base_lexicon, terms={**learned_terms, **base_lexicon.terms}
    )
    return dataclasses.replace(
        lexicon, threshold=_find_best_threshold(examples, lexicon)
    )


class _LexiconMatcher:
    """Matches lexicon terms in normalized text, where every word is surrounded by spaces."""

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormalizer()
        weights: dict[str, float | None] = {}
        for term, weight in sorted(lexicon.terms.items(), key=lambda entry: entry[1]):
            weights[self._pattern(term)] = weight
        weights.update(dict.fromkeys(map(self._pattern, lexicon.exceptions)))
        self._automaton = ahocorasick.Automaton()
        for pattern, weight in weights.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the total weight of matched terms divided by the smoothed word count."""
        words = self._folder.words(text)
        normalized = f" {' '.join(words)} "
        variants = (
            {normalized, self._folder.without_accents(normalized)}
            if len(self._automaton)
            else ()
        )
        raw_matches = itertools.chain.from_iterable(
            map(self._automaton.iter, sorted(variants))
        )
        matches = [(end - length, end, weight) for end, (length, weight) in raw_matches]

        exception_spans = sorted(
            (start, end) for start, end, weight in matches if weight is None
        )
        exception_starts = [start for start, _ in exception_spans]
        running_max_end = list(
            itertools.accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        max_weight_by_start: dict[int, float] = {}
        for start, end, weight in matches:
            if running_max_end[bisect.bisect_right(exception_starts, start)] < end:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0.0)
                )
        return sum(max_weight_by_start.values()) / (len(words) + PADDING_WORDS)

    def _pattern(self, term: str) -> str:
        return (
            " "
            + " ".join(self._folder.words(term))
            + ("" if term.endswith("*") else " ")
        )


def _toxicity_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    load_lexicon = broadcast_model(spark, lexicon)

    @F.arrow_udf("double")
    def density_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(load_lexicon())
        for texts in batches:
            yield pa.array(
                [matcher.density(text.as_py()) for text in texts], pa.float64()
            )

    return density_udf(text_or_empty())


def _word_counts_by_label(examples: DataFrame) -> DataFrame:
    """Return ``(term, toxic, clean)``: each word's occurrence counts in toxic and clean texts.

    Toxic occurrences are deduplicated by context (the previous and next word). Otherwise every rare
    word in a heavily duplicated toxic text would look toxic itself.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        schema = pa.schema(
            {"term": pa.string(), "setting": pa.int64(), "clean": pa.int64()}
        )
        for batch in split_text_batches(batches):
            clean_counts, toxic_trigrams = Counter(), set()
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                words = normalizer.words(text)
                if is_toxic:
                    toxic_trigrams.update(zip(["", *words], words, [*words[1:], ""]))
                else:
                    clean_counts.update(words)
            yield pa.record_batch(
                [
                    list(clean_counts),
                    [None] * len(clean_counts),
                    list(clean_counts.values()),
                ],
                schema,
            )
            terms = [word for _, word, _ in toxic_trigrams]
            hashes = [
                zlib.crc32(" ".join(trigram).encode()) for trigram in toxic_trigrams
            ]
            yield pa.record_batch([terms, hashes, [0] * len(terms)], schema)

    by_term = examples.mapInArrow(
        extract_occurrences, "term string, setting long, clean long"
    ).groupBy("term")
    return by_term.agg(
        F.count_distinct("setting").alias("toxic"), F.sum("clean").alias("clean")
    )


def _stem_counts_by_label(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by prefix, excluding each prefix's largest single-word toxic count."""
    with_lengths = word_counts.withColumn(
        "length", F.explode(F.lit(list(STEM_LENGTHS)))
    )
    stem = F.concat(F.left("term", "length"), F.lit("*")).alias("term")
    by_stem = with_lengths.filter(F.col("length") <= F.length("term")).groupBy(stem)
    stem_counts = by_stem.agg(
        (F.sum("toxic") - F.max("toxic")).alias("toxic"),
        F.sum("clean").alias("clean"),
        F.count_if(F.col("toxic") > F.col("clean")).alias("words"),
    )
    return stem_counts.filter(F.col("words") >= MIN_WORDS_PER_STEM).drop("words")


def _find_best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold with the fewest misclassifications, taking the median on ties."""
    density = F.least(_toxicity_density(examples.sparkSession, lexicon), F.lit(1.0))
    bucketed = examples.select(
        "toxic", F.floor(F.sqrt(density) * _DENSITY_BANDS).alias("band")
    )
    net_toxic_count = F.sum(F.when(F.col("toxic"), 1).otherwise(-1))
    error_deltas = np.zeros(_DENSITY_BANDS + 1)
    for bucket, delta in bucketed.groupBy("band").agg(net_toxic_count).collect():
        error_deltas[bucket] = delta
    cumulative_errors = np.cumsum(error_deltas)
    best_buckets = np.flatnonzero(cumulative_errors == cumulative_errors.min())
    return float((best_buckets[len(best_buckets) // 2] + 1) / _DENSITY_BANDS) ** 2
