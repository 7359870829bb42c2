"""Test PageRank, shortest paths and connected components against known results and brute force."""

import random
from functools import partial

import numpy as np
import pytest

from pagetide.operators import links, reachability
from pagetide.operators.pagerank import compute_pagerank
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.session import run_concurrently
from pagetide.schemas import STRING, STRINGS, schema_of
from tests import brute_force
from tests.helpers import assert_rows_equal, read_records, collect_rows

# Graph specs in parse_graph_spec() format, each paired with its convergence threshold.
SMALL_GRAPHS = {
    "cycle": ("a>b b>c c>a", 0.005),
    "lone page": ("a>", 0.005),
    "self-link": ("a>a", 0.005),
    "star": ("a>b b>a c>a d>a", 0.005),
    "unlinked page": ("a>b b>a c>a", 0.005),
    "shortcut": ("a>bc b>c c>a", 0.005),
    "two-way street": ("a>b b>ac c>bd d>c", 0.005),
    "dead end": ("a>bc b>a c>", 1e-10),
    "figure of eight": ("a>bd b>c c>aa d>e e>ae", 1e-6),
    "menu tree": ("a>bc b>ade c>afg d>ab e>a f>ac g>ag", 1e-6),
}


def make_graph_df(spark, graph: brute_force.Graph):
    return create_local_df(spark, graph.items(), schema_of(page=STRING, links=STRINGS))


def parse_graph_spec(text: str) -> brute_force.Graph:
    """Parse a spec into adjacency lists: in 'a>bc b>', a links to b and c; b has no outlinks."""
    return {entry[0]: list(entry[2:]) for entry in text.split()}


def numbered(adjacency: dict[int, list[int]]) -> brute_force.Graph:
    return {
        f"{page}.html": [f"{t}.html" for t in targets]
        for page, targets in adjacency.items()
    }


def scores_of(spark, text: str, **options) -> dict[str, float]:
    return dict(
        collect_rows(
            compute_pagerank(
                make_graph_df(spark, parse_graph_spec(text)), **options
            ).scores
        )
    )


def read_site_bodies(data_dir: str) -> dict[str, str | None]:
    return {
        row["object_name"]: row["body"]
        for row in read_records(data_dir, "site_objects")
    }


@pytest.fixture
def graph(data_dir) -> brute_force.Graph:
    return brute_force.build_site_graph(read_site_bodies(data_dir))


@pytest.fixture(scope="module")
def solved(spark) -> dict[str, dict[str, float]]:
    """Compute PageRank scores for all SMALL_GRAPHS concurrently."""
    jobs = [
        partial(scores_of, spark, spec, threshold=t)
        for spec, t in SMALL_GRAPHS.values()
    ]
    return dict(zip(SMALL_GRAPHS, run_concurrently(spark, *jobs), strict=True))


def test_symmetric_graphs_have_uniform_scores(solved):
    assert solved["cycle"] == pytest.approx({"a": 1 / 3, "b": 1 / 3, "c": 1 / 3})
    assert solved["self-link"] == pytest.approx({"a": 1.0})


def test_dangling_page_score_is_not_redistributed(solved):
    assert solved["lone page"] == pytest.approx({"a": 0.15})
    assert solved["dead end"] == pytest.approx(
        {"a": 74 / 511, "b": 57 / 511, "c": 57 / 511}
    )


def test_hub_ranks_first_and_pages_without_inlinks_get_minimum_score(solved):
    star_scores = solved["star"]
    assert max(star_scores, key=star_scores.get) == "a"
    assert star_scores["c"] == star_scores["d"] == pytest.approx(0.15 / 4)
    assert solved["unlinked page"]["c"] == pytest.approx(0.05)


def test_score_increases_with_inlink_contributions(solved):
    assert sorted(solved["shortcut"], key=solved["shortcut"].get) == ["b", "a", "c"]
    chain_scores = solved["two-way street"]
    assert chain_scores["b"] > chain_scores["a"] == pytest.approx(chain_scores["d"])


@pytest.mark.parametrize("name", ["figure of eight", "menu tree"])
def test_scores_sum_to_one_without_dangling_pages(solved, name):
    assert sum(solved[name].values()) == pytest.approx(1)


def test_pagerank_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, monkeypatch
):
    spark_env = spark._jsc.sc().env()

    def snapshot_after_executor_loss(df, **metrics):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return Snapshot(df, **metrics)

    monkeypatch.setattr(
        "pagetide.operators.pagerank.Snapshot", snapshot_after_executor_loss
    )
    spec = "a>bc b>c c>a"
    assert scores_of(spark, spec) == pytest.approx(
        brute_force.pagerank(parse_graph_spec(spec))[0]
    )


def test_custom_damping_and_threshold_without_broadcast(spark, no_broadcast):
    spec = "a>bbxa b>c c>ad d> e>a"
    expected, _ = brute_force.pagerank(
        parse_graph_spec(spec), damping=0.5, threshold=1e-4
    )
    assert scores_of(spark, spec, damping=0.5, threshold=1e-4) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("options", [{"damping": 1.0}, {"threshold": 0.0}])
def test_rejects_non_convergent_settings(spark, options):
    with pytest.raises(ValueError):
        scores_of(spark, "a>a", **options)


def test_broken_link_counts_toward_degrees_but_not_edge_weights(spark):
    graph_df = make_graph_df(spark, parse_graph_spec("a>bbx b>"))
    assert_rows_equal(links.degrees(graph_df), [("a", 3, 0), ("b", 0, 2)])
    assert_rows_equal(links.target_in_degrees(graph_df), [("b", 2), ("x", 1)])
    assert_rows_equal(links.weighted_edges(graph_df), [("a", "b", 2, 1.0)])


@pytest.mark.queries("pagerank", "pagerank_trace")
def test_pagerank_scores_and_trace_match_brute_force(results, graph):
    scores, trace = brute_force.pagerank(graph)
    assert_rows_equal(
        results["pagerank"], [(*item, len(trace)) for item in scores.items()]
    )
    assert_rows_equal(results["pagerank_trace"], trace)


@pytest.mark.queries("top_pagerank")
def test_top_pagerank_returns_top_five_pages(results, graph):
    scores, _ = brute_force.pagerank(graph)
    top_pages = sorted(scores.items(), key=lambda item: (-round(item[1], 12), item[0]))[
        :5
    ]
    assert_rows_equal(
        results["top_pagerank"],
        [(*item, rank) for rank, item in enumerate(top_pages, start=1)],
    )


@pytest.mark.queries("link_graph_report")
def test_link_graph_report(results, graph):
    scores, _ = brute_force.pagerank(graph)
    top_pages = sorted(scores, key=lambda page: (-scores[page], page))[:5]
    expected = [("top", page, scores[page]) for page in top_pages]
    degrees = {
        "outgoing": [len(targets) for targets in graph.values()],
        "incoming": brute_force.build_adjacency_matrix(graph).sum(axis=0),
    }
    percentiles = {"min": 0, "median": 50, "max": 100} | {
        f"p{p}": p for p in range(20, 101, 20)
    }
    for section, values in degrees.items() if graph else []:
        expected.append((section, "mean", np.mean(values)))
        expected += [
            (section, item, np.percentile(values, p)) for item, p in percentiles.items()
        ]
    assert_rows_equal(results["link_graph_report"], expected)


def test_score_ties_are_broken_lexicographically_by_name(spark):
    top_pages_df = compute_pagerank(
        make_graph_df(spark, numbered({2: [10], 10: [2]}))
    ).best()
    assert_rows_equal(top_pages_df, [("10.html", 0.5, 1), ("2.html", 0.5, 2)])


@pytest.mark.queries("pagerank_after_upload")
def test_pagerank_after_upload(results, data_dir, graph):
    staged = [
        row
        for row in read_records(data_dir, "staged_files")
        if "/" not in row["file_path"]
    ]
    bodies = read_site_bodies(data_dir) | {
        f"site/{row['file_path']}": row["body"] for row in staged
    }
    old_scores, _ = brute_force.pagerank(graph)
    new_scores, _ = brute_force.pagerank(brute_force.build_site_graph(bodies))
    expected = [
        (page, old_scores.get(page), score) for page, score in new_scores.items()
    ]
    assert_rows_equal(results["pagerank_after_upload"], expected)


@pytest.mark.queries("rank_versus_traffic")
def test_rank_versus_traffic(results, data_dir, graph):
    scores, _ = brute_force.pagerank(graph)
    hits = dict.fromkeys(graph, 0)
    for row in read_records(data_dir, "request_log"):
        name = row["requested_file"].rstrip("/").rpartition("/")[2]
        if row["is_banned"] == 0 and name in hits:
            hits[name] += 1
    hits_per_score = sum(hits.values()) / (sum(scores.values()) or 1)
    expected = [
        (page, s, hits[page], hits[page] / s / hits_per_score)
        for page, s in scores.items()
    ]
    assert_rows_equal(results["rank_versus_traffic"], expected)


@pytest.mark.queries("clicks_to_home")
def test_clicks_to_home(results, graph):
    assert_rows_equal(results["clicks_to_home"], brute_force.clicks(graph))


@pytest.mark.queries("link_components")
def test_link_components(results, graph):
    assert_rows_equal(
        results["link_components"], brute_force.find_connected_components(graph)
    )


def test_long_chains_are_fully_traversed(spark):
    directed_chain = {page: [page - 1] for page in range(700)}
    bidirectional_chain = {page: [page - 1, page + 1] for page in range(700, 760)}
    cycle = {page: [1000 + (page + 1) % 50] for page in range(1000, 1050)}
    graph = numbered(directed_chain | bidirectional_chain | cycle)
    assert_rows_equal(
        reachability.shortest_paths_to(make_graph_df(spark, graph)),
        brute_force.clicks(graph),
    )
    assert_rows_equal(
        reachability.connected_components(make_graph_df(spark, graph)),
        brute_force.find_connected_components(graph),
    )


def test_reachability_on_skewed_graph_without_broadcast(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("pagetide.operators.joins.SAMPLED_SHARE", 1.0)
    monkeypatch.setattr("pagetide.operators.reachability.MIN_HOP_BUDGET", 0)
    monkeypatch.setattr("pagetide.operators.reachability.PLAIN_PASSES", 2)
    rng = random.Random(3)
    graph = numbered(
        {n: [rng.choice([1, rng.randrange(150), n // 2])] for n in range(120)}
    )
    graph["1.html"].append("0.html")
    assert_rows_equal(
        reachability.shortest_paths_to(make_graph_df(spark, graph)),
        brute_force.clicks(graph),
    )
    assert_rows_equal(
        reachability.connected_components(make_graph_df(spark, graph)),
        brute_force.find_connected_components(graph),
    )


def test_missing_home_page_is_unreachable(spark):
    graph_df = make_graph_df(spark, numbered({1: [0], 2: [1]}))
    assert_rows_equal(
        reachability.shortest_paths_to(graph_df),
        [("1.html", None, None), ("2.html", None, None)],
    )
