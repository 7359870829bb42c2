"""Tests for URL resolution and normalization, host-level PageRank, and the crawl frontier."""

import re
from collections import Counter, defaultdict
from urllib.parse import urljoin, urlsplit

import pytest
from pyspark.sql.functions import lit, transform

from pagetide.functions import urls
from tests import brute_force
from tests.helpers import assert_rows_equal, read_records

# Examples from RFC 3986, section 5.4, resolved against http://a/b/c/d;p?q with fragments removed.
URL_RESOLUTION_CASES = {
    "g:h": None,
    "http:g": None,
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g/",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    ".": "http://a/b/c/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
}
URL_NORMALIZATION_CASES = {
    "HTTP://User@Example.ORG:80?Q#f": "http://User@example.org/?Q",
    "https://a:80/%7E//x/../?": "https://a:80/%7E//?",
    "https://[::A]:443/\n": "https://[::a]/\n",
    "http://:80/": None,
    "ftp://a/": None,
    "/relative": None,
}


def test_url_resolution_follows_rfc_3986(spark):
    resolved_urls = urls.resolve_urls(
        lit(list(URL_RESOLUTION_CASES)), lit("http://a/b/c/d;p?q")
    )
    assert spark.range(1).select(resolved_urls).first()[0] == list(
        URL_RESOLUTION_CASES.values()
    )


def test_url_normalization_preserves_semantics(spark):
    normalized_urls = transform(lit(list(URL_NORMALIZATION_CASES)), urls.normalized)
    assert spark.range(1).select(normalized_urls).first()[0] == list(
        URL_NORMALIZATION_CASES.values()
    )


def normalize_url(url: str) -> str | None:
    match = re.match(r"(?i)(https?://)([^/?#:]+)([^/?#]*)([^?#]*)([^#]*)", url)
    if not match:
        return None
    scheme, host, port, path, query = match.groups()
    port = "" if scheme.lower() + port in ("http://:80", "https://:443") else port
    while (
        simplified_path := re.sub(r"/\.(/|$)|(^|/[^/]*)/\.\.(/|$)", "/", path, count=1)
    ) != path:
        path = simplified_path
    return f"{scheme.lower()}{host.lower()}{port}{path or '/'}{query}"


def resolve_url(reference: str, base_url: str) -> str | None:
    if re.match("[^:/?#]+:", reference):
        return normalize_url(reference)
    if reference.startswith("//"):
        return normalize_url(base_url.partition("//")[0] + reference)
    return normalize_url(urljoin(base_url, reference))


def build_crawl_graph(data_dir: str) -> brute_force.Graph:
    fetches = read_records(data_dir, "crawled_pages")
    fetches.sort(key=lambda row: (row["fetched_at"], row["fetch_id"]))
    return {
        page: [
            resolve_url(link, page)
            for link in re.findall(r'(?i)<a\s+href="([^"]*)"', html or "")
        ]
        for page, html in ((normalize_url(row["url"]), row["html"]) for row in fetches)
        if page
    }


@pytest.mark.queries("crawl_frontier")
def test_crawl_frontier_ranking_matches_brute_force(results, data_dir):
    graph = build_crawl_graph(data_dir)
    inbound_scores = defaultdict(list)
    for page, score in brute_force.pagerank(graph)[0].items():
        for target in set(graph[page]) - graph.keys() - {None}:
            if re.match(r"https?://(\[[^]/]*\]|[^[:/]*)(:[0-9]*)?/", target):
                inbound_scores[target].append(score)
    actual = results["crawl_frontier"].sort_by("place")
    expected = [
        (target, len(scores), sum(scores)) for target, scores in inbound_scores.items()
    ]
    assert_rows_equal(actual.drop_columns("place"), expected)
    assert actual["place"].to_pylist() == list(range(1, len(actual) + 1))
    assert actual["priority"].to_pylist() == sorted(
        actual["priority"].to_pylist(), reverse=True
    )


@pytest.mark.queries("pagerank_by_host")
def test_pagerank_by_host_matches_brute_force(results, data_dir):
    graph = build_crawl_graph(data_dir)
    scores, trace = brute_force.pagerank(graph)
    page_hosts = {page: urlsplit(page).hostname for page in graph}
    host_scores = defaultdict(list)
    for page, score in scores.items():
        host_scores[page_hosts[page]].append(score)
    host_edges = (
        (page_hosts[page], page_hosts.get(target))
        for page in graph
        for target in graph[page]
    )
    inbound = Counter(target for source, target in host_edges if source != target)
    expected = [
        (
            host,
            len(host_scores[host]),
            sum(host_scores[host]),
            inbound[host],
            len(trace),
        )
        for host in host_scores
    ]
    assert_rows_equal(results["pagerank_by_host"], expected)
