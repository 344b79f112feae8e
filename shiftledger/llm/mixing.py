"""Upsample or downsample documents so that each source reaches its target share of the words.

Word counts are summed per source, and a source's target divided by its size is its sampling rate.
A document is emitted floor(rate) times, and once more if its hash falls below the rate's fractional
part. Everything is a DataFrame operation, so any number of sources is supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import alias_columns, null_to_zero
from shiftledger.llm.documents import WORD_PATTERN, document_key, text_or_empty
from shiftledger.llm.sharing import stored
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.ordering import number_rows, with_running_totals

MAX_RATE = 3.0
DRAWS = 16

_ALLOCATION_COLUMNS = ("size", "source_size", "target", "copies")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    named_weights = (
        F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
    )
    return F.coalesce(*named_weights, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources in code point order, nulls last."""
    return F.get(
        F.lit(list(weights)), (F.col("source_number") % len(weights)).cast("int")
    )


def allocate_copies(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    draws: int = DRAWS,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target`` and ``copies`` columns.

    ``weight`` is an expression over ``source``, ``source_number`` and ``source_size``, such as
    ``sqrt(source_size)``. A budget of ``total_share`` of all words is split among the sources by
    weight. Each target is capped at ``max_rate`` times its source's size, and the excess is
    redistributed to the other sources.

    A few long documents can push a small source far from its target, so each source tries
    ``draws`` seeds and keeps the closest result. With ``draws=1`` this is plain random sampling.

    Null is treated as a regular source. A null text has size 0, and a source without words or
    weight gets no copies. Sampling depends only on ids, texts and the seed, so reruns are
    deterministic and duplicate rows get the same number of copies.
    """
    sampling_cols = [
        F.struct("source").alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64(document_key(), F.lit(seed)).alias("ticket"),
    ]
    sizes = stored(docs.select(*sampling_cols))
    targets = stored(_compute_source_targets(sizes, weight, total_share, max_rate))
    plan = stored(_with_closest_draw(sizes, targets, draws))

    joined = lookup_join(
        docs.select(F.struct("*").alias("row"), *sampling_cols),
        plan,
        ["origin"],
        "inner",
    )
    row = F.col("row")
    for name in _ALLOCATION_COLUMNS:
        row = row.withField(name, F.col(name))
    allocated = joined.withColumn("copies", _copy_count(F.col("draw")))
    return allocated.select(row.alias("row")).select("row.*")


def mix_sources(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Replicate each row by its ``allocate_copies`` count, adding a 1-based ``copy`` index."""
    inputs = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    sampled = allocate_copies(inputs, weight, **options).filter(F.col("copies") > 0)
    copies = sampled.select(
        "document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    row = F.col("document").withField("copy", F.col("copy"))
    return copies.select(row.alias("row")).select("row.*")


def _compute_source_targets(
    sizes: DataFrame, weight: Column, total_share: float, max_rate: float
) -> DataFrame:
    """Compute ``(origin, source_size, target)`` by water-filling.

    Each target is ``min(cap, weight * scale)``. Sources reach their caps in order of cap / weight.
    Assuming that exactly the sources before a given one are capped yields either the true scale or
    an underestimate, so the true scale is the maximum of these candidates.
    """
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source", F.col("origin.source"))
    sources = number_rows(
        sources, [F.asc_nulls_last("source")], "source_number", start=0
    )
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    sources = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * float(max_rate)}
    )
    total_words, total_weight = sources.agg(
        null_to_zero(F.sum("source_size")), null_to_zero(F.sum("weight"))
    ).first()

    cap, weight = F.col("cap"), F.col("weight")
    order = [F.try_divide(cap, weight), "source_number"]
    cumulative = with_running_totals(
        sources.filter(weight > 0), order, caps=cap, weights=weight
    )
    remaining_words = total_words * total_share - (F.col("caps") - cap)
    remaining_weight = F.greatest(total_weight - (F.col("weights") - weight), weight)
    (scale,) = cumulative.agg(
        null_to_zero(F.max(remaining_words / remaining_weight))
    ).first()
    return sources.select(
        "origin", "source_size", F.least(cap, weight * scale).alias("target")
    )


def _with_closest_draw(sizes: DataFrame, targets: DataFrame, draws: int) -> DataFrame:
    """Add the ``draw`` whose sampled word count is closest to each source's target."""

    def score_draw(draw: int) -> Column:
        abs_error = F.abs(
            F.sum(F.col("size") * _copy_count(F.lit(draw))) - F.col("target")
        )
        return F.struct(*alias_columns({"miss": abs_error, "draw": F.lit(draw)}))

    best_draw = F.array_min(F.array(*map(score_draw, range(draws))))["draw"]
    by_source = lookup_join(sizes, targets, ["origin"], "inner").groupBy(
        *targets.columns
    )
    return by_source.agg(best_draw.alias("draw"))


def _copy_count(draw: Column) -> Column:
    rate = null_to_zero(F.try_divide("target", "source_size"))
    uniform_sample = F.shiftrightunsigned(F.xxhash64("ticket", draw), 11) / 2.0**53
    return F.floor(rate) + (uniform_sample < rate - F.floor(rate)).cast("long")
