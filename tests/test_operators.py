"""Test the generic operators against brute-force results on skewed, multi-partition data."""

import datetime
import itertools
import random
import types

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftledger.operators.components import connected_components
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.dedup import first_per_key, latest_per_key
from shiftledger.operators.frames import create_constant_df, few_rows
from shiftledger.operators.joins import lookup_join, with_group_aggregates
from shiftledger.operators.ordering import (
    number_by_id,
    number_rows,
    with_running_totals,
)
from shiftledger.operators.pruning import filter_by_dates
from shiftledger.operators.staging import materialize, scratch_scope, get_checkpoint_dir
from shiftledger.session import changed_settings
from shiftledger.storage import path_exists
from tests.support import values


def test_constant_df_round_trips_values(spark):
    texts = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "{braces}",
        "line\nbreak",
        "换刀",
        "",
        None,
    ]
    rows = [
        (n, text, n / 3, datetime.date(2024, 2, 29)) for n, text in enumerate(texts)
    ]
    schema = "n INT, `odd ``name``` STRING, third DOUBLE, day DATE"
    assert [
        tuple(row) for row in create_constant_df(spark, schema, rows).collect()
    ] == rows
    assert create_constant_df(spark, schema, []).collect() == []


def test_few_rows_raises_instead_of_truncating(spark):
    assert len(few_rows(spark.range(3), at_most=3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        few_rows(spark.range(4), at_most=3)


def test_row_numbers_and_running_totals_span_partitions(spark, as_if_large):
    df = spark.range(0, 500, 1, 4).selectExpr(
        "id * 7919 % 503 AS key", "nullif(id % 9 - 4, 2) AS amount"
    )
    sorted_rows = values(df)
    numbered_df = number_rows(df, ["key"], "place", start=10)
    assert len(numbered_df.inputFiles()) > 1
    assert values(numbered_df) == [
        (*row, n) for n, row in enumerate(sorted_rows, start=10)
    ]
    totals = itertools.accumulate(amount or 0 for _, amount in sorted_rows)
    expected = [(*row, total) for row, total in zip(sorted_rows, totals)]
    assert values(with_running_totals(df, ["key"], total=F.col("amount"))) == expected


def test_number_by_id_handles_sparse_and_extreme_ids(spark, as_if_large):
    ids = [-(2**63), -9, -8, -1, *range(0, 60, 3), *range(2**40, 2**40 + 30), 2**63 - 1]
    df = create_constant_df(
        spark, "id BIGINT", zip(random.Random(1).sample(ids, len(ids)))
    )
    numbered_df = number_by_id(df, "id", "place", block_bits=3)
    assert values(numbered_df, "place", "id") == list(enumerate(ids, start=1))


def test_row_numbering_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "place").collect() == []
    assert number_by_id(spark.range(0), "id", "place").collect() == []


def test_deduplication_does_not_mix_values_across_rows(spark):
    df = create_constant_df(
        spark,
        "key STRING, position INT, left STRING, right STRING",
        [
            ("a", 2, "x", None),
            ("a", 1, None, "y"),
            (None, 3, "p", "q"),
            (None, 4, None, None),
        ],
    )
    assert values(first_per_key(df, ["key"], "position", copies=F.count("*"))) == [
        ("a", 1, None, "y", 2),
        (None, 3, "p", "q", 2),
    ]
    assert values(latest_per_key(df, ["key"], "position")) == [
        ("a", 2, "x", None),
        (None, 4, None, None),
    ]


@pytest.fixture
def skewed(spark):
    """Return skewed data (1/3 hot key, 1/3 null keys) and a lookup table for half the keys."""
    key_expr = "int(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END) AS key"
    df = spark.range(0, 9000, 1, 6).selectExpr(key_expr)
    return df, spark.range(0, 9000, 2).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, as_if_large, how):
    df, lookup_df = skewed
    assert values(lookup_join(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(skewed, as_if_large):
    key_partitions = values(
        lookup_join(*skewed, ["key"]), "key", "spark_partition_id()"
    )
    for hot_key in (0, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            > 1
        )


def test_salted_lookup_balances_partition_sizes(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 2).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(df, spark.range(60_000).toDF("key"), ["key"], "inner")
        partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
        sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 2 * 60_000 / 16


def test_group_aggregates_match_window_aggregates(skewed, as_if_large):
    df = skewed[0].filter("key IS NOT NULL")
    expected_df = df.withColumn("copies", F.count("*").over(Window.partitionBy("key")))
    assert values(with_group_aggregates(df, ["key"], copies=F.count("*"))) == values(
        expected_df
    )


def find_reference_components(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [*zip(range(60), range(1, 61)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(299, leaf) for leaf in range(200, 260)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)] + [
        (7, 7)
    ]
    components_df = connected_components(
        create_constant_df(spark, "a INT, b INT", edges), "a", "b"
    )
    assert values(components_df) == find_reference_components(edges)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_files_and_only_on_success(spark):
    def write_scratch_file():
        return materialize(spark.range(0, 3, 1, 1)).inputFiles()[0]

    unscoped_file = write_scratch_file()
    with pytest.raises(OSError), scratch_scope():
        failure_file = write_scratch_file()
        raise OSError("made-up failure")
    with scratch_scope():
        success_file = write_scratch_file()
    exists = [
        path_exists(spark, file) for file in (unscoped_file, failure_file, success_file)
    ]
    assert exists == [True, True, False]


def test_checkpoint_dir_is_required_on_cluster():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(types.SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_filter_by_dates_prunes_partitions_for_large_and_empty_date_sets(
    spark, tmp_path
):
    days_df = spark.range(600_000).selectExpr("id AS day", "int(id DIV 200000) AS era")
    days_df.write.parquet(str(tmp_path / "days"), partitionBy="era")
    # Corrupt the partition between the requested ones so the read fails unless it is pruned.
    for file in (tmp_path / "days" / "era=1").glob("*.parquet"):
        file.write_bytes(b"unreadable")
    stored_df = spark.read.schema(days_df.schema).parquet(str(tmp_path / "days"))
    assert (
        filter_by_dates(stored_df, days_df.filter("era != 1 AND day % 2 = 0")).count()
        == 200_000
    )
    assert filter_by_dates(stored_df, days_df.limit(0)).count() == 0


def test_low_frequency_key_is_salted_when_it_exceeds_average_partition_size(
    spark, as_if_large
):
    df = spark.range(2_000_000).selectExpr("id", "if(id % 2000 = 0, 0, id) AS key")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        joined_df = lookup_join(df, spark.range(1).toDF("key"), ["key"], "inner")
    assert len(set(values(joined_df, "spark_partition_id()"))) > 1
