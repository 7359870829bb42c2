"""Test the distributed join, ranking and quantile operators by forcing their large-data paths."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from pagetide.operators import joins, quantiles, ranking
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.schemas import DOUBLE, LONG, STRING, schema_of
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and some have a null key."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 999 END")
    return spark.range(40_000, numPartitions=32).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(900).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, no_broadcast, how):
    joined_df = joins.skew_aware_join(facts, lookup, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(facts.join(lookup, "key", how)))


def test_hot_key_is_spread_across_partitions(spark, facts, lookup, no_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = joins.skew_aware_join(facts, lookup, "key").withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = np.bincount(joined_df.toArrow()["task"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_sizes.max() < partition_sizes.sum() / 4


def test_lookup_is_broadcast_only_within_threshold(spark, facts, no_broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    keys_df = spark.range(100_000).toDF("key")
    for lookup_df, join_strategy in [
        (keys_df.filter("key < 99"), "BroadcastHashJoin"),
        (keys_df, "SortMergeJoin"),
    ]:
        plan = get_physical_plan(joins.skew_aware_join(facts, lookup_df, "key"))
        assert re.findall(r"(\w+Join) \[key#", plan) == [join_strategy]


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_partitioned_row_numbers_match_sort_order(spark, monkeypatch, groups):
    monkeypatch.setattr(ranking, "TASK_ROWS", 40)
    rng = random.Random(0)
    rows = [(rng.choice("aaab"), value) for value in rng.sample(range(9999), 300)]
    df = create_local_df(spark, rows, schema_of(group=STRING, value=LONG))
    expected = [
        (group, value, sum(v >= value for g, v in rows if g == group or not groups))
        for group, value in rows
    ]
    assert_rows_equal(ranking.numbered(df, groups, [desc("value")]), expected)


@pytest.mark.parametrize(
    "keys",
    [[], [None], [7], [None, -(2**63), *range(300), 2**60, 2**60 + 1, 2**63 - 1]],
    ids=["no key", "a null key", "one key", "uneven keys"],
)
def test_deduplicates_and_numbers_rows_in_one_shuffle(spark, monkeypatch, keys):
    monkeypatch.setattr(ranking, "TASK_ROWS", 40)
    rows = [(key, str(key)) for key in keys]
    duplicated_rows = random.Random(0).sample(rows * 2, 2 * len(rows))
    df = create_local_df(spark, duplicated_rows, schema_of(key=LONG, text=STRING))
    partitioner = ranking.KeyRangePartitioner(df, "key")
    distinct_df = partitioner.distinct(df)
    numbered_df = partitioner.numbered(Snapshot(distinct_df).rows)
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(rows, 1)]
    )
    assert len(keys) < 2 or get_physical_plan(distinct_df).count("Exchange") == 1
    assert "Exchange" not in get_physical_plan(numbered_df)


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    samples = {
        "spread": rng.lognormal(3, 4, 5000) * rng.choice([-1, 1], 5000),
        "narrow": 1000 + rng.random(2000),
        "tied": rng.integers(0, 3, 1000).astype(float),
        "pair": np.array([1.0, 1e12]),
        "single": np.array([0.0]),
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    df = create_local_df(spark, rows, schema_of(name=STRING, x=DOUBLE))
    summary_df = quantiles.summarize(
        df, ["name"], "x", {"a": 0.001, "b": 0.5, "c": 0.99}
    )
    expected = [
        (name, len(x), x.mean(), *np.quantile(x, [0, 1, 0.001, 0.5, 0.99]))
        for name, x in samples.items()
    ]
    assert_rows_equal(summary_df, expected)


@pytest.mark.parametrize("n", [1, 10, 11, 600, 1050])
def test_nth_smallest_matches_full_sort(spark, monkeypatch, n):
    monkeypatch.setattr(quantiles, "TASK_ROWS", 10)
    rng = random.Random(0)
    values = (
        [rng.randrange(-(2**63), 2**63) for _ in range(700)]
        + [7] * 300
        + list(range(50))
    )
    df = create_local_df(spark, [(value,) for value in values], schema_of(x=LONG))
    assert quantiles.nth_smallest(df, col("x"), n, len(values)) == sorted(values)[n - 1]
