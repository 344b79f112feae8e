"""Exact Jaccard self-join on word n-grams, using vertical partitioning.

See Rong et al., *Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics* (2017).
N-grams are globally ordered, rarest first, and range-partitioned into fragments. A pair's overlap
is counted in each fragment separately, and the partial overlaps are summed.

Prefix filtering limits the candidate pairs: two sets can only be similar if their prefixes share
an n-gram. Identical sets are deduplicated. To find groups, each set is first compared with its most
central candidate, and then only with sets that are not yet in its group. A group of near-duplicates
therefore costs about one comparison per member, without missing any match between groups.
N-grams are compared by 56-bit hashes.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.arrays import to_list_array, mix64, sizes_to_offsets, run_starts
from shiftledger.llm.documents import (
    key_from_parts,
    select_distinct_documents,
    exclude_documents,
)
from shiftledger.llm.key_counts import BLOCK_BYTES, Blocks, map_with_key_counts
from shiftledger.llm.sharing import stored
from shiftledger.llm.shingles import RowHashes, hash_words, shingles
from shiftledger.operators.components import connected_components
from shiftledger.operators.frames import get_shuffle_partitions
from shiftledger.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)

_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, grams array<long>"
)
# An n-gram's sort key is its frequency band in the top byte, followed by its hash.
_BANDS_PER_DOUBLING, _LAST_BAND = 4, 127


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles reach a Jaccard ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words forms a single shingle. A text without words never matches.
    ``fragments`` and ``block_bytes`` only affect how the work is partitioned.
    """

    width: int = 5
    threshold: float = 0.8
    fragments: int = 8
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "threshold must lie between 0 and 1, and width must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, so that boundary comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and return ``(key, n_shingles, leader)`` for every row.

    ``leader`` is the key with the smallest id in the row's connected component, including the row
    itself. Null ids sort last. Rows that share an id are grouped only if their texts are.
    """
    join = _JaccardJoin(docs, config)
    initial_edges = join.links(join.central_pairs())
    initial_groups = connected_components(initial_edges, "left", "right")
    cross_group_edges = join.links(join.pairs_between(initial_groups)).select(
        "left", "right"
    )
    groups = connected_components(
        cross_group_edges.union(initial_groups), "left", "right"
    )

    grouped = _with_group(join.sets.select("set_id", "digest", "first"), groups)
    leaders = with_group_aggregates(grouped, ["group"], leader=F.min("first"))
    return join.documents(
        leaders.select("digest", F.col("leader.key").alias("leader")), "leader"
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs are ``(left, right, jaccard)`` between the keys of representatives, and the mapping is
    ``(key, n_shingles, representative)`` for every row. The number of pairs is quadratic in the
    size of a near-duplicate group; ``find_similar_groups`` avoids enumerating them.
    """
    join = _JaccardJoin(docs, config)
    empty_groups = docs.sparkSession.range(0).selectExpr("id AS node", "id AS root")
    edges = join.links(join.pairs_between(empty_groups))
    for side in ("left", "right"):
        nodes = join.sets.select(
            F.col("set_id").alias(side), F.col("first").alias(f"{side}_first")
        )
        edges = lookup_join(edges, nodes, [side], "inner")
    pairs = edges.select(
        F.least("left_first", "right_first")["key"].alias("left"),
        F.greatest("left_first", "right_first")["key"].alias("right"),
        "jaccard",
    )
    representatives = join.sets.select(
        "digest", F.col("first.key").alias("representative")
    )
    return pairs, join.documents(representatives, "representative")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the leader of each near-duplicate group, deduplicating repeated leader rows."""
    keys = stored(find_similar_groups(docs, config).groupBy("key", "leader").count())
    is_leader = F.col("key") == F.col("leader")
    is_duplicated = F.col("count") > 1
    unique_leaders = exclude_documents(docs, keys.filter(~is_leader | is_duplicated))
    return unique_leaders.union(
        select_distinct_documents(docs, keys.filter(is_leader & is_duplicated))
    )


class _JaccardJoin:
    """Candidate generation and verification over the materialized n-gram sets of a corpus."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self.similarity = config
        profiles = map_with_key_counts(
            Blocks.of(docs, config.block_bytes),
            lambda texts: shingles(hash_words(texts), config.width, keep_short=True),
            functools.partial(_build_profiles, ratio=config.ratio),
            _PROFILE_SCHEMA,
        )
        self.profiles = stored(profiles)

        first_doc = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), key_from_parts())
        )
        by_digest = self.profiles.filter(F.isnotnull("digest")).groupBy(
            "digest", "size"
        )
        sets = by_digest.agg(first_doc.alias("first"), F.first("grams").alias("grams"))
        self.sets = stored(sets.withColumn("set_id", F.monotonically_increasing_id()))
        self.prefixes = self._prefixes()
        self.fragments = self._fragments()

    def documents(self, keys: DataFrame, output_col: str) -> DataFrame:
        """Look up each document's ``output_col`` by digest, using its own key if it has none."""
        docs = self.profiles.select(
            "doc_id", "text_hash", "digest", key_from_parts(), "size"
        )
        mapped = lookup_join(
            docs.filter(F.isnotnull("digest")), stored(keys), ["digest"], "inner"
        )
        singletons = docs.filter(F.isnull("digest")).withColumn(
            output_col, F.col("key")
        )
        return mapped.unionByName(singletons).select(
            "key", F.col("size").alias("n_shingles"), output_col
        )

    def central_pairs(self) -> DataFrame:
        """Pair each set with at most one hub: the candidate with the highest reach / size ratio."""
        slack = F.col("reach") / F.col("size")
        hub = F.max(F.struct(slack.alias("spare"), "set_id", "size", "reach")).alias(
            "hub"
        )
        hubs = self.prefixes.groupBy("gram").agg(hub, F.count("*").alias("sets"))
        pairs = lookup_join(
            self.prefixes, stored(hubs.filter(F.col("sets") > 1)), ["gram"], "inner"
        )
        pairs = pairs.filter(
            _is_candidate_pair("hub") & (F.col("hub.set_id") != F.col("set_id"))
        )
        return pairs.groupBy("set_id").agg(F.max("hub")["set_id"]).toDF("left", "right")

    def pairs_between(self, groups: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different groups.

        For each n-gram, only sets outside its largest group are on the probe side. They are
        filtered against each distinct ``(size, reach)`` first, then joined to the sets that pass.
        """
        prefixes = _with_group(self.prefixes, groups)
        by_gram = prefixes.groupBy("gram", "group").count().groupBy("gram")
        largest = by_gram.agg(
            F.max_by("group", "count").alias("largest"), F.count("*").alias("n")
        )
        cross_group_grams = stored(largest.filter(F.col("n") > 1).drop("n"))
        postings = stored(lookup_join(prefixes, cross_group_grams, ["gram"], "inner"))

        size_bounds = F.struct("size", "reach").alias("shape")
        probes = postings.filter(F.col("group") != F.col("largest"))
        probe_bounds = probes.join(
            postings.select("gram", size_bounds).distinct(), "gram"
        )
        partners = postings.select(
            "gram", size_bounds, F.struct("set_id", "group").alias("partner")
        )
        pairs = probe_bounds.filter(_is_candidate_pair("shape")).join(
            partners, ["gram", "shape"]
        )
        pairs = pairs.filter(F.col("group") != F.col("partner.group"))
        ids = ("set_id", "partner.set_id")
        return pairs.select(
            F.least(*ids).alias("left"), F.greatest(*ids).alias("right")
        ).distinct()

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return ``(left, right, jaccard)`` for the candidate pairs that meet the threshold."""
        joined = self.with_segments(stored(pairs))
        partial_overlap = F.size(F.array_intersect("left_grams", "right_grams"))
        sizes = (F.col("left_size") + F.col("right_size")).alias("sizes")
        totals = joined.groupBy("left", "right", sizes).agg(
            F.sum(partial_overlap).alias("overlap")
        )

        numerator, denominator = self.similarity.ratio
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        matches = totals.filter(overlap * denominator >= union * numerator)
        return stored(
            matches.select("left", "right", (overlap / union).alias("jaccard"))
        )

    def with_segments(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to both sets' n-grams, with one row per fragment where both are non-empty.

        A hub set appears in every pair of its group, which skews the join. Each side is therefore
        salted by the other side's id, and a set is replicated only to the salts its pairs use.
        """
        n_salts = F.lit(get_shuffle_partitions(pairs))
        joined = pairs = pairs.select(
            "*",
            F.pmod(F.xxhash64("right"), n_salts).alias("left_salt"),
            F.pmod(F.xxhash64("left"), n_salts).alias("right_salt"),
        )
        for side, extra_keys in (("left", []), ("right", ["fragment"])):
            join_keys = [side, f"{side}_salt"]
            size_col = f"{side}_size"
            grams_col = f"{side}_grams"
            sets = self.sets.withColumnsRenamed({"set_id": side, "size": size_col})
            salted = sets.join(
                broadcast_if_small(pairs.select(join_keys).distinct()), side
            )
            exploded = F.posexplode(self.fragments).alias("fragment", grams_col)
            segments = salted.select(*join_keys, size_col, exploded).filter(
                F.size(grams_col) > 0
            )
            joined = joined.join(segments, join_keys + extra_keys)
        return joined

    def _prefixes(self) -> DataFrame:
        """Return ``(set_id, size, gram, reach)`` for each n-gram in a set's filtering prefix.

        ``reach`` is the maximum size of a matching set if this is the first n-gram they share.
        """
        numerator, denominator = self.similarity.ratio
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        sets = self.sets.withColumn("shared", F.size("grams").cast("long"))
        prefix = F.slice("grams", 1, (F.col("shared") - min_overlap + 1).cast("int"))
        grams = sets.select(
            "set_id", "size", "shared", F.posexplode(prefix).alias("at", "gram")
        )
        max_match_size = F.expr(
            f"(shared - at) * {numerator + denominator} div {numerator} - size"
        )
        return grams.select("set_id", "size", "gram", max_match_size.alias("reach"))

    def _fragments(self) -> Column:
        """Build an expression that splits ``grams`` into fragments at approximate quantiles."""
        n_fragments = self.similarity.fragments
        sample = F.get("grams", F.pmod(F.hash("digest"), F.size("grams"))).alias("gram")
        quantiles = [i / n_fragments for i in range(1, n_fragments + 1)]
        (pivots,) = (
            self.sets.select(sample).agg(F.percentile_approx("gram", quantiles)).first()
        )
        bounds = [-1, *sorted(set((pivots or [])[:-1])), np.iinfo(np.int64).max]

        def filter_grams(low: int, high: int) -> Column:
            return F.filter("grams", lambda gram: (gram > low) & (gram <= high))

        return F.array(*map(filter_grams, bounds, bounds[1:]))


def _is_candidate_pair(other: str) -> Column:
    """Check that the row and the struct ``other`` each have a size within the other's ``reach``."""
    return (F.col("size") <= F.col(f"{other}.reach")) & (
        F.col(f"{other}.size") <= F.col("reach")
    )


def _with_group(sets: DataFrame, groups: DataFrame) -> DataFrame:
    roots = broadcast_if_small(groups.toDF("set_id", "group"))
    return sets.join(roots, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )


def _build_profiles(
    block: pa.Table, found: RowHashes, counts: np.ndarray, ratio: tuple[int, int]
) -> pa.Table:
    """Return each text's set size, plus its digest and shared n-grams if it could match another."""
    bands = np.minimum(np.log2(counts) * _BANDS_PER_DOUBLING, _LAST_BAND).astype(
        np.uint64
    )
    grams = (bands << np.uint64(56)) | (found.keys >> np.uint64(8))
    order = np.argsort(grams)
    order = order[
        np.argsort(
            found.rows[order].astype(np.min_scalar_type(len(block))), stable=True
        )
    ]
    order = order[run_starts(found.rows[order], grams[order])]
    rows = found.rows[order]
    grams = grams[order]
    is_shared = counts[order] > 1

    sizes = np.bincount(rows, minlength=len(block))
    n_shared = np.bincount(rows[is_shared], minlength=len(block))
    numerator, denominator = ratio
    can_match = (sizes > 0) & (n_shared * denominator >= sizes * numerator)

    checksums = np.zeros((2, len(block)), np.uint64)
    np.add.at(checksums[0], rows, grams)
    np.add.at(checksums[1], rows, mix64(grams))
    digests = [digest.tobytes() for digest in checksums.T]
    shared_grams = grams[is_shared & can_match[rows]].astype(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary(), mask=~can_match),
            "grams": to_list_array(
                sizes_to_offsets(n_shared * can_match), shared_grams
            ),
        }
    )
