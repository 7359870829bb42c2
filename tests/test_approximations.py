"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, rand

from pagetide.operators.traffic import approx_distinct_clients
from pagetide.operators.words import bigram_counts, frequent_bigrams
from pagetide.queries import links, words
from pagetide.sources.inputs import read_table
from tests.helpers import (
    assert_rows_equal,
    truncate_to_hour,
    read_records,
    collect_rows,
    run_sql,
)


def assert_frequent_bigrams(actual, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    estimates = {}
    for bigram, estimate, total_bigrams in collect_rows(actual):
        estimates[bigram] = estimate
        assert total_bigrams == total
        assert exact_counts[bigram] >= 0.0008 * total
        assert abs(estimate - exact_counts[bigram]) <= 0.0001 * total
    assert all(
        bigram in estimates
        for bigram, count in exact_counts.items()
        if count >= 0.001 * total
    )


@pytest.mark.queries("approx_frequent_bigrams")
def test_frequent_bigrams(results, data_dir):
    exact_counts = dict(collect_rows(run_sql(data_dir, words.BIGRAM_COUNTS_SQL)))
    assert_frequent_bigrams(results["approx_frequent_bigrams"], exact_counts)


def test_frequent_bigrams_when_cardinality_exceeds_sketch_capacity(spark):
    rare_word_expr = "translate(string(abs(hash(id, n))), '0123456789', 'abcdefghij')"
    text_expr = f"array_join(transform(sequence(1, 500), n -> {rare_word_expr}), ' ')"
    phrase_exprs = "if(id % 5 < 3, ' just enough', ''), if(id % 3 = 0, ' too few', ''), ' very common'"
    pages_df = spark.range(900).select(
        col("id").alias("page"),
        expr(f"concat({text_expr}, {phrase_exprs})").alias("body"),
    )
    assert_frequent_bigrams(
        frequent_bigrams(pages_df), dict(collect_rows(bigram_counts(pages_df)))
    )


@pytest.mark.queries("approx_degree_quintiles")
def test_degree_quintiles(results, data_dir):
    exact = run_sql(data_dir, links.PAGE_DEGREES_SQL)
    degrees = {
        "outgoing": np.array(exact["out_links"]),
        "incoming": np.array(exact["in_links"]),
    }
    rows = collect_rows(results["approx_degree_quintiles"])
    assert len(rows) == (10 if len(exact) else 0)
    for direction, percentile, page_count, estimate in rows:
        values = degrees[direction]
        assert page_count == len(values) and estimate in values
        assert 100 * np.mean(values < estimate) <= percentile + 1
        assert 100 * np.mean(values <= estimate) >= percentile - 1
        assert percentile < 100 or estimate == values.max()


@pytest.mark.queries("approx_distinct_clients")
def test_distinct_clients(results, data_dir):
    log = read_records(data_dir, "request_log")
    rows_by_period = defaultdict(list)
    first_day = min((row["created_at"].date() for row in log), default=None)
    for row in log:
        day = row["created_at"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ]:
            rows_by_period[period].append(row)
    estimates = collect_rows(results["approx_distinct_clients"])
    assert sorted(row[:2] for row in estimates) == sorted(rows_by_period)
    for granularity, period_start, request_count, *distinct_counts in estimates:
        rows = rows_by_period[granularity, period_start]
        ips = {r["client_ip"] for r in rows} - {""}
        paths = {r["requested_file"] for r in rows}
        assert request_count == len(rows)
        assert distinct_counts == pytest.approx([len(ips), len(paths)], rel=0.05)


def test_distinct_clients_ignore_row_order_and_duplicates(spark, large_dir):
    log_df = read_table(spark, large_dir, "request_log")
    duplicated_df = (
        log_df.union(log_df.filter("id % 3 = 0"))
        .repartition(5)
        .sortWithinPartitions(rand(1))
    )
    expected, actual = (
        approx_distinct_clients(df).drop("request_count")
        for df in (log_df, duplicated_df)
    )
    assert_rows_equal(actual, collect_rows(expected))


@pytest.mark.queries("approx_hourly_latency")
def test_hourly_latency(results, data_dir):
    durations = defaultdict(list)
    for row in {
        row["request_id"]: row for row in read_records(data_dir, "raw_requests")
    }.values():
        hour = truncate_to_hour(row["received_at"])
        for stage in ["headers", "read", "send", "insert"]:
            if row["http_method"] == "GET" and row[f"{stage}_ns"] is not None:
                durations[hour, stage].append(row[f"{stage}_ns"] / 1e6)
    rows = collect_rows(results["approx_hourly_latency"])
    assert sorted(row[:2] for row in rows) == sorted(durations)
    for hour, stage, count, *estimates in rows:
        values = np.array(durations[hour, stage])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates, strict=True):
            assert np.sum(values < estimate) <= (quantile + 0.005) * count + 1
            assert np.sum(values <= estimate) >= (quantile - 0.005) * count - 1
