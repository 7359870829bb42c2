"""Test strongly connected components of hosts and their PageRank against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pagetide.operators.circles import strongly_connected_components
from pagetide.operators.link_farms import detect_link_farms
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import LONG, schema_of
from pagetide.sources.inputs import read_table
from tests import brute_force
from tests.helpers import assert_rows_equal, read_records, collect_rows


def find_nontrivial_sccs(edges: list[tuple]) -> set[frozenset]:
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)

    def find_reachable(start) -> set:
        visited, frontier = {start}, {start}
        while (
            frontier := {
                target for node in frontier for target in successors.get(node, ())
            }
            - visited
        ):
            visited |= frontier
        return visited

    reachable = {node: find_reachable(node) for node in successors}
    components = (
        frozenset(b for b in reachable[a] if a in reachable.get(b, ()))
        for a in reachable
    )
    return {component for component in components if len(component) > 1}


def host_of(url: str | None) -> str:
    return re.split("[/:?#]", (url or "").partition("://")[2])[0].lower()


def expected_farms(
    data_dir: str, min_link_ratio=0.5, share_threshold=0.5, damping=0.85
) -> list[tuple]:
    links = [
        (row["source_url"], row["target_url"])
        for row in read_records(data_dir, "crawl_links")
    ]
    links = [link for link in links if all(map(host_of, link))]
    outlink_counts = defaultdict(Counter)
    for source, target in ((host_of(a), host_of(b)) for a, b in links):
        if source != target:
            outlink_counts[source][target] += 1
    heavy_edges = [
        (host, target_host)
        for host, target_counts in outlink_counts.items()
        for target_host in target_counts
        if target_counts[target_host] >= min_link_ratio * max(target_counts.values())
    ]
    farms = {}
    for component in find_nontrivial_sccs(heavy_edges):
        target_counts = sum((outlink_counts[host] for host in component), Counter())
        if (
            internal_share := sum(target_counts[host] for host in component)
            / target_counts.total()
        ) > share_threshold:
            farms |= dict.fromkeys(component, (min(component), internal_share))

    def compute_host_scores(edges: list[tuple]) -> Counter:
        graph = {url: [] for link in links for url in link}
        host_scores = Counter()
        for source, target in edges:
            graph[source].append(target)
        for page, score in brute_force.pagerank(graph, damping)[0].items():
            host_scores[host_of(page)] += score
        return host_scores

    def is_intra_farm_link(source: str, target: str) -> bool:
        return (
            source != target and source in farms and farms[source] == farms.get(target)
        )

    full_scores = compute_host_scores(links)
    filtered_scores = compute_host_scores(
        [link for link in links if not is_intra_farm_link(*map(host_of, link))]
    )
    return [
        (host, *farm, full_scores[host], filtered_scores[host])
        for host, farm in farms.items()
    ]


def test_sccs_match_brute_force_on_cycles_chains_and_random_edges(spark):
    rng = random.Random(0)
    cycle = [(1000 + n, 1000 + (n + 1) % 150) for n in range(150)]
    chained_pairs = [
        (n, target) for n in range(2000, 2012) for target in (n ^ 1, n + 1)
    ]
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    edges = [*cycle, *chained_pairs, *random_edges, (0, 1000), (1005, 2000), (7, 7)]
    components = defaultdict(set)
    edges_df = create_local_df(spark, edges, schema_of(node=LONG, other=LONG))
    for node, component_id in collect_rows(strongly_connected_components(edges_df)):
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == find_nontrivial_sccs(edges)


@pytest.mark.queries("host_link_farms")
def test_farms_and_scores_match_brute_force(results, data_dir):
    assert_rows_equal(results["host_link_farms"], expected_farms(data_dir))


def test_custom_settings_with_outlinks_split_across_rows(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("pagetide.operators.pagerank.ROW_LINKS", 2)
    farms_df = detect_link_farms(
        read_table(spark, awkward_dir, "crawl_links"), 0.2, 0.3, damping=0.5
    )
    expected = expected_farms(awkward_dir, 0.2, 0.3, 0.5)
    assert_rows_equal(farms_df, expected)
    assert len(expected) > len(expected_farms(awkward_dir)) > 0
