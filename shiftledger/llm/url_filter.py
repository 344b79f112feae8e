"""Allow or block pages using host and path rules, without joining pages to rules.

A rule's key is its host concatenated with its path, and its shape is its host label count and path
length. A URL has one candidate key per shape, built from the corresponding host suffix and path
prefix. The candidate keys of all pages form the universe of a Bloom filter cascade, which gives an
exact membership test for rule keys.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import alias_columns
from shiftledger.llm.arrays import to_list_array, sizes_to_offsets
from shiftledger.llm.bloom_cascade import build_cascade
from shiftledger.llm.sharing import broadcast_model, stored

ALLOW, BLOCK = "allow", "block"
# Caps a broadcast cascade at 50 MB. Larger rule sets are applied in multiple passes.
RULES_PER_PASS = 5_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict`` for each row's ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, and
    block rules win ties. If none matches, the rule is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. A null URL, or one without ``://``, has an empty host and path. Rules without a host
    or a valid verdict are ignored, and a null rule path matches every path. The result is exact for
    the contents of ``pages`` at call time.
    """
    rule_keys = stored(_rule_keys(rules))
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    columns = {
        "row": F.struct("*"),
        "host": _ascii_lower(host),
        "path": path,
        "fitting": F.array(),
    }
    urls = pages.select(*alias_columns(columns))

    n_passes = max(1, math.ceil(rule_keys.count() / rules_per_pass))
    for pass_index in range(n_passes):
        rule_batch = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index
        )
        if pass_index:
            urls = stored(urls)
        urls = urls.withColumn(
            "fitting", F.concat("fitting", _match_rules(urls, rule_batch))
        )

    best_match = F.array_max("fitting")
    verdict = (
        F.when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    row = F.col("row").withField("host", F.col("host")).withField("path", F.col("path"))
    row = row.withField("rule", best_match["rule"]).withField("verdict", verdict)
    return urls.select(row.alias("row")).select("row.*")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Return ``(key, labels, path_length, blocks)`` for each distinct valid rule."""
    host = _ascii_lower(F.col("host"))
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    key_columns = {
        "key": F.concat(host, path),
        "labels": F.size(F.split(host, r"\.")),
        "path_length": F.length(path),
    }
    valid_rules = rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.groupBy(*alias_columns(key_columns)).agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the rules matching ``host`` and ``path`` as structs whose maximum is the best match."""
    shapes = [
        tuple(row) for row in rules.select("labels", "path_length").distinct().collect()
    ]

    @F.arrow_udf("array<string>")
    def url_keys_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _url_keys(hosts, paths, shapes)

    universe = urls.select(F.explode(url_keys_udf("host", "path")).alias("key"))
    cascades = build_cascade(rules, universe), build_cascade(
        rules.filter("blocks"), rules
    )
    load_cascades = broadcast_model(urls.sparkSession, cascades)

    @F.arrow_udf("array<struct<length: int, blocks: boolean, rule: string>>")
    def match_rules_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        rule_cascade, block_cascade = load_cascades()
        for hosts, paths in batches:
            keys = _url_keys(hosts, paths, shapes)
            is_rule = rule_cascade.holds(keys.flatten())
            matched_keys = keys.flatten().filter(is_rule)
            fields = [
                pc.utf8_length(matched_keys),
                block_cascade.holds(matched_keys),
                matched_keys,
            ]
            matches = pa.StructArray.from_arrays(fields, ["length", "blocks", "rule"])
            yield to_list_array(
                sizes_to_offsets(is_rule)[np.asarray(keys.offsets)], matches
            )

    return match_rules_udf("host", "path")


def _url_keys(
    hosts: pa.Array, paths: pa.Array, shapes: list[tuple[int, int]]
) -> pa.ListArray:
    """Return each URL's candidate keys, one per applicable rule shape."""

    def build_keys(host: str, path: str) -> list[str]:
        labels = host.split(".")
        return [
            ".".join(labels[-n_labels:]) + path[:path_length]
            for n_labels, path_length in shapes
            if n_labels <= len(labels) and path_length <= len(path)
        ]

    return pa.array(
        map(build_keys, hosts.to_pylist(), paths.to_pylist()), pa.list_(pa.string())
    )
