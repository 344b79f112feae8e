"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import itertools
import random
from collections import Counter

import pytest

from shiftledger.llm import jaccard_join
from shiftledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from shiftledger.llm.jobs import near_duplicate_report
from shiftledger.session import changed_settings
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    windows,
    words,
)


def shingle_set(text, width):
    tokens = tuple(words(ascii_lower(text)))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(rows, width, percent):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    cluster_ids = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if 100 * min_size >= percent * max_size and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            cluster_ids = [
                cluster_ids[i] if cluster_id == cluster_ids[j] else cluster_id
                for cluster_id in cluster_ids
            ]
    assignments = sorted(
        (row[0], cluster_id)
        for row, cluster_id in zip(rows, cluster_ids)
        if row[0] is not None
    )
    min_doc_ids = {cluster_id: doc_id for doc_id, cluster_id in reversed(assignments)}
    return Counter(
        (row[0], len(s), min_doc_ids.get(cluster_id))
        for row, s, cluster_id in zip(rows, shingle_sets, cluster_ids)
    )


def generate_near_duplicate_chains(seed):
    """Generate small-vocabulary texts by editing earlier ones, so clusters form transitively."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(12)] + ["W1", "É", "é"]
    texts = [rng.choices(vocabulary, k=length) for length in (1, 2, 5, 30, 60, 60, 120)]
    for _ in range(150):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, len(edited))
            edited[start : start + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(edited)
    return list(zip(rng.sample(range(900), len(texts)), map(" ".join, texts)))


def run_clustering(spark, rows, config):
    clusters_df = find_similar_groups(documents(spark, rows), config)
    return to_multiset(
        clusters_df, "key.doc_id", "n_shingles", "leader.doc_id AS leader"
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 50)])
def test_clusters_match_brute_force(spark, width, percent):
    rows = generate_near_duplicate_chains(width) + make_edge_case_rows()
    config = SimilarityConfig(width, percent / 100, block_bytes=40_000)
    assert run_clustering(spark, rows, config) == brute_force_clusters(
        rows, width, percent
    )


def test_pair_at_exact_threshold_matches_without_broadcast(spark, as_if_large):
    rows = [
        (doc_id, " ".join(map(str, range(n))))
        for doc_id, n in [(3, 12), (2, 11), (1, 10)]
    ]
    assert run_clustering(spark, rows, SimilarityConfig(3, 0.9)) == {
        (3, 10, 2): 1,
        (2, 9, 2): 1,
        (1, 8, 1): 1,
    }


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicate_chains(7)
    representative_ids = {
        shingle_set(text, 3): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected = Counter(
        (
            *sorted((representative_ids[a], representative_ids[b])),
            len(a & b) / len(a | b),
        )
        for a, b in itertools.combinations(representative_ids, 2)
        if meets_jaccard_threshold(a, b, 80)
    )
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(3, 0.8)
    )
    assert to_multiset(pairs_df, "left.doc_id", "right.doc_id", "jaccard") == expected
    assert to_multiset(
        members_df, "key.doc_id", "representative.doc_id AS first"
    ) == Counter(
        (doc_id, representative_ids[shingle_set(text, 3)] if text else doc_id)
        for doc_id, text in rows
    )


def make_large_cluster_rows():
    base_tokens = [f"w{i}" for i in range(200)]
    return [
        (n, " ".join([*base_tokens[: n % 200], f"x{n}", *base_tokens[n % 200 :]]))
        for n in range(900)
    ]


def test_salting_spreads_central_set_pairs_across_join_keys(spark):
    rows = make_large_cluster_rows()
    join = jaccard_join._JaccardJoin(documents(spark, rows), SimilarityConfig())
    pairs_df = join.central_pairs()
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salted_df = join.with_segments(pairs_df)
    counts_by_key = to_multiset(salted_df, "right", "fragment", "right_salt")
    counts_by_set = Counter()
    for (right, fragment, _), count in counts_by_key.items():
        counts_by_set[right, fragment] += count
    assert max(counts_by_set.values()) > len(rows) / 2
    assert max(counts_by_key.values()) < len(rows) / 8


def test_large_cluster_compares_about_one_pair_per_document(spark, monkeypatch):
    rows = make_large_cluster_rows()
    pair_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def links_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", links_spy)
    assert {
        leader for *_, leader in run_clustering(spark, rows, SimilarityConfig())
    } == {0}
    assert sum(pair_counts) < 2 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(docs_df, "doc_id") - to_multiset(deduplicated_df, "doc_id") == {
        (1010,): 1,
        (None,): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_generated_corpus(spark, plant_dir):
    expected = brute_force_clusters(
        read_fixture_rows("documents", "doc_id", "text"), 3, 90
    )
    assert to_multiset(near_duplicate_report(spark, plant_dir)) == expected
