"""Tests for the Bloom filter cascade and URL filtering against brute force. All URLs are synthetic."""

import random
import re
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from shiftledger.llm.bloom_cascade import build_cascade
from shiftledger.llm.jobs import URL_VERDICTS_SQL, url_verdict_report
from shiftledger.llm.url_filter import apply_url_rules
from shiftledger.operators.frames import create_constant_df
from tests.llm.corpus import ascii_lower, to_multiset
from tests.support import assert_matches_sql

RULE_COLUMNS = "host STRING, path STRING, verdict STRING"


def brute_force_match_url(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict


def make_pages_df(spark, urls):
    urls_df = create_constant_df(spark, "url STRING", zip(urls)).coalesce(2)
    return urls_df.selectExpr("*", "1 AS host", "2 AS row", "3 AS fitting")


def test_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = spark.range(0, 100_000, 1, 2).selectExpr("string(id) AS key")
    cascade = build_cascade(
        universe_df.filter("key % 20 = 0"), universe_df.union(universe_df)
    )
    is_member = cascade.holds(pa.array(map(str, range(100_000))))
    assert is_member.tolist() == [number % 20 == 0 for number in range(100_000)]
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 5_000


def test_cascade_unpickles_without_package_installed(spark, tmp_path):
    keys_df = spark.range(3).selectExpr("string(id) AS key")
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    pickled = cloudpickle.dumps(build_cascade(keys_df, keys_df))
    subprocess.run(command, input=pickled, cwd=tmp_path, check=True)


@pytest.mark.parametrize("rules_per_pass", [1000, 15])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(4)

    def generate_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 3)))

    def generate_path(segments):
        return "".join(
            f"/{segment}" for segment in rng.choices(segments, k=rng.randint(0, 2))
        )

    verdicts = rng.choices(["allow", "block"], k=30)
    rules = [
        (generate_host(["a", "org"]), generate_path(["", "é", "en"]), verdict)
        for verdict in verdicts
    ]
    suffixes = rng.choices(["", "?u=http://a.org/en", "#top"], k=500)
    urls = [
        f"x://{generate_host(['A', 'ba', 'org', 'É'])}{generate_path(['é', 'en1', ''])}{suffix}"
        for suffix in suffixes
    ]
    urls += [
        None,
        "",
        "a.org/en",
        "://",
        "http://a.org:80/",
        "http://" + "a." * 50_000 + "org/",
    ]
    invalid_rules = [(None, "/", "block"), ("", None, "block"), ("org", "/", None)]
    rules_df = create_constant_df(spark, RULE_COLUMNS, rules + invalid_rules)
    result_df = apply_url_rules(
        make_pages_df(spark, urls), rules_df, rules_per_pass=rules_per_pass
    )
    assert result_df.columns == [
        "url",
        "host",
        "row",
        "fitting",
        "path",
        "rule",
        "verdict",
    ]
    expected = Counter(brute_force_match_url(url, rules) for url in urls)
    assert to_multiset(result_df, "url", "host", "path", "rule", "verdict") == expected


def test_handles_empty_rules_or_pages(spark):
    empty_rules_df = create_constant_df(spark, RULE_COLUMNS, [])
    result_df = apply_url_rules(
        make_pages_df(spark, ["http://a.org/"]), empty_rules_df, default="block"
    )
    assert to_multiset(result_df, "rule", "verdict") == {(None, "block"): 1}
    single_rule_df = create_constant_df(spark, RULE_COLUMNS, [("org", None, "block")])
    assert apply_url_rules(make_pages_df(spark, []), single_rule_df).collect() == []


def test_report_matches_reference_sql(spark, plant_dir):
    assert_matches_sql(
        url_verdict_report(spark, plant_dir), URL_VERDICTS_SQL, plant_dir
    )
