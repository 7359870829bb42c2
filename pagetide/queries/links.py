"""Queries on the site's link graph: edges, degrees, PageRank, connectivity and link health."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import (
    crawl,
    journeys,
    link_farms,
    links,
    reachability,
    site_health,
)
from pagetide.operators.pagerank import compute_pagerank, score_changes
from pagetide.operators.pages import apply_uploads, numbered_pages, staged_objects
from pagetide.plans.site import Site, analyze_links, most_linked_pages
from pagetide.queries.shared_sql import (
    LENIENT_GRAPH_CTE,
    LENIENT_LINKS_EXPR,
    LOGGED_FILE_NAME_EXPR,
    NUMBERED_PAGES_CTE,
    STRICT_GRAPH_CTE,
    STRICT_LINKS_EXPR,
    UPLOADS_CTE,
)
from pagetide.sources.inputs import read_table


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_objects")


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_objects(read_table(spark, data_dir, "staged_files"))


def _load_strict_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.build_strict_graph(_objects(spark, data_dir))


def _load_lenient_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.build_lenient_graph(_objects(spark, data_dir))


def link_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-degree and in-degree statistics and the top five pages by PageRank."""
    return analyze_links(spark, Site(table=_objects(spark, data_dir))).report()


def top_out_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five numbered pages by out-degree."""
    return links.top_sources(_load_lenient_graph(spark, data_dir))


TOP_OUT_LINKS_SQL = f"""
WITH {LENIENT_GRAPH_CTE}
SELECT page, len(targets) AS link_count,
       row_number() OVER (ORDER BY link_count DESC, page)::INT AS place
FROM graph QUALIFY place <= 5"""


def top_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered pages' top five link targets by in-degree, including missing targets."""
    return links.top_targets(_load_lenient_graph(spark, data_dir))


TOP_IN_LINKS_SQL = f"""
WITH {LENIENT_GRAPH_CTE}
SELECT target, count(*) AS link_count,
       row_number() OVER (ORDER BY link_count DESC, target)::INT AS place
FROM links GROUP BY target QUALIFY place <= 5"""


def top_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five pages by out-degree and top five targets by in-degree in one pass."""
    return most_linked_pages(spark, Site(table=_objects(spark, data_dir)))


TOP_LINKED_PAGES_SQL = f"""
SELECT 'outgoing' AS direction, page, place, link_count FROM ({TOP_OUT_LINKS_SQL})
UNION ALL
SELECT 'incoming', target, place, link_count FROM ({TOP_IN_LINKS_SQL})"""


def links_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all links extracted for PageRank, preserving document order and duplicates."""
    return links.explode_edges(_load_strict_graph(spark, data_dir))


LINKS_STRICT_SQL = f"WITH {STRICT_GRAPH_CTE} SELECT * FROM links"


def links_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all links in the numbered pages, ignoring case and whitespace in anchor tags."""
    return links.explode_edges(_load_lenient_graph(spark, data_dir))


LINKS_LENIENT_SQL = f"WITH {LENIENT_GRAPH_CTE} SELECT * FROM links"


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges to stored pages, weighted by their share of the source's resolved links."""
    return links.weighted_edges(_load_strict_graph(spark, data_dir))


RESOLVE_LINKS_SQL = f"""
WITH {STRICT_GRAPH_CTE}
SELECT page, target, count(*) AS link_count,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS link_share
FROM links WHERE target IN (SELECT page FROM graph) GROUP BY page, target"""


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree and in-degree of each page."""
    return links.degrees(_load_strict_graph(spark, data_dir))


PAGE_DEGREES_SQL = f"WITH {STRICT_GRAPH_CTE} SELECT * FROM degrees"


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, min, max and exact quintiles of out-degree and in-degree."""
    return links.degree_summary(_load_strict_graph(spark, data_dir))


DEGREE_SUMMARY_SQL = f"""
WITH {STRICT_GRAPH_CTE}
SELECT direction, avg(n) AS mean, median(n) AS median, min(n) AS min, max(n) AS max,
       quantile_cont(n, 0.2) AS p20, quantile_cont(n, 0.4) AS p40, quantile_cont(n, 0.6) AS p60,
       quantile_cont(n, 0.8) AS p80, quantile_cont(n, 1.0) AS p100
FROM (SELECT unnest(['outgoing', 'incoming']) AS direction,
             unnest([out_links, in_links])::DOUBLE AS n FROM degrees)
GROUP BY direction"""


def approx_degree_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate out-degree and in-degree quintiles in one pass."""
    return links.approx_degree_quintiles(_load_strict_graph(spark, data_dir))


def link_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links from the numbered pages to each target, including missing targets."""
    return links.target_in_degrees(_load_lenient_graph(spark, data_dir))


LINK_TARGET_COUNTS_SQL = f"""
WITH {LENIENT_GRAPH_CTE} SELECT target, count(*) AS link_count FROM links GROUP BY target"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank score along with the iteration count."""
    return compute_pagerank(_load_strict_graph(spark, data_dir)).with_iteration_count()


def top_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages in descending order of PageRank."""
    return compute_pagerank(_load_strict_graph(spark, data_dir)).best()


def pagerank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank convergence trace: total score and relative change per iteration."""
    return compute_pagerank(_load_strict_graph(spark, data_dir)).trace()


def pagerank_after_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's PageRank before and after uploading the staged pages."""
    objects = _objects(spark, data_dir)
    updated_objects = apply_uploads(objects, _read_uploads(spark, data_dir))
    return score_changes(
        links.build_strict_graph(objects), links.build_strict_graph(updated_objects)
    )


def clicks_to_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest path length to the home page, exposing dead ends and cycles."""
    return reachability.shortest_paths_to(_load_strict_graph(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the link graph."""
    return reachability.connected_components(_load_strict_graph(spark, data_dir))


def broken_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing link targets with their referring pages and 404 counts."""
    errors = read_table(spark, data_dir, "error_log")
    return site_health.broken_links(_load_strict_graph(spark, data_dir), errors)


BROKEN_LINK_REPORT_SQL = f"""
WITH {STRICT_GRAPH_CTE}
SELECT target, count(*) AS link_count, count(DISTINCT page) AS referring_pages,
       min(page) AS first_referrer,
       (SELECT count(*) FROM error_log
        WHERE error_code = 404 AND {LOGGED_FILE_NAME_EXPR} = target) AS not_found_count
FROM links WHERE target NOT IN (SELECT page FROM graph) GROUP BY target"""


def link_pattern_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with links that PageRank misses because only the lenient pattern matches them."""
    return site_health.pattern_differences(numbered_pages(_objects(spark, data_dir)))


LINK_PATTERN_DIFFERENCES_SQL = f"""
WITH {NUMBERED_PAGES_CTE}
SELECT page, len(exact) AS strict_links, len(loose) AS lenient_links,
       len(list_distinct([t FOR t IN loose IF NOT list_contains(exact, t)])) AS missed_targets
FROM (SELECT page, {STRICT_LINKS_EXPR} AS exact, {LENIENT_LINKS_EXPR} AS loose FROM numbered)
WHERE len(loose) > len(exact)"""


def orphan_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic to orphan pages, which have no incoming links from other pages."""
    requests = read_table(spark, data_dir, "request_log")
    return site_health.orphan_traffic(_load_strict_graph(spark, data_dir), requests)


ORPHAN_PAGE_TRAFFIC_SQL = f"""
WITH {STRICT_GRAPH_CTE}
SELECT page, count(id) AS served_count, max(created_at) AS last_served_at
FROM graph LEFT JOIN (FROM request_log WHERE is_banned = 0) ON {LOGGED_FILE_NAME_EXPR} = page
WHERE page NOT IN (SELECT target FROM links WHERE target <> links.page) GROUP BY page"""


def rank_versus_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's PageRank with its traffic to identify discrepancies."""
    scores = compute_pagerank(_load_strict_graph(spark, data_dir)).scores
    return site_health.rank_versus_traffic(
        scores, read_table(spark, data_dir, "request_log")
    )


def upload_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the links that the upload would add or remove for each staged page."""
    return site_health.link_changes(
        _objects(spark, data_dir), _read_uploads(spark, data_dir)
    )


UPLOAD_LINK_CHANGES_SQL = f"""
WITH {UPLOADS_CTE},
versions AS (
    SELECT object_name, body, true AS is_new FROM uploads
    UNION ALL
    SELECT object_name, body, false FROM site_objects SEMI JOIN uploads USING (object_name))
SELECT substr(object_name, 6) AS page, target,
       count(*) FILTER (NOT is_new) AS old_links, count(*) FILTER (is_new) AS new_links,
       'site/' || target IN (
           SELECT object_name FROM site_objects UNION SELECT object_name FROM uploads
       ) AS target_exists
FROM (SELECT object_name, is_new, unnest({STRICT_LINKS_EXPR}) AS target FROM versions)
GROUP BY object_name, target HAVING old_links <> new_links"""


def pagerank_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the crawl's link graph and sum the scores by host."""
    return crawl.rank_hosts(read_table(spark, data_dir, "crawled_pages", spread=True))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl frontier: uncrawled link targets prioritized by incoming PageRank."""
    return crawl.build_crawl_frontier(
        read_table(spark, data_dir, "crawled_pages", spread=True)
    )


def host_link_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that mostly link to each other; compare PageRank with and without those links."""
    return link_farms.detect_link_farms(
        read_table(spark, data_dir, "crawl_links", spread=True)
    )


def pagerank_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard and click-weighted PageRank for each page."""
    page_views = read_table(spark, data_dir, "browse_log")
    return journeys.rank_by_clicks(_load_strict_graph(spark, data_dir), page_views)


def link_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click-through statistics, including unused links and transitions without a link."""
    page_views = read_table(spark, data_dir, "browse_log")
    return journeys.click_through_stats(_load_strict_graph(spark, data_dir), page_views)


LINK_CLICK_THROUGH_SQL = f"""
WITH {STRICT_GRAPH_CTE},
views AS (
    SELECT lag({LOGGED_FILE_NAME_EXPR}) OVER in_order AS page, {LOGGED_FILE_NAME_EXPR} AS target,
           epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order AS pause
    FROM browse_log WHERE is_banned = 0 AND client_ip <> ''
    WINDOW in_order AS (PARTITION BY client_ip ORDER BY created_at, id)),
pairs AS (
    SELECT page AS source_page, target AS target_page,
           count(*) FILTER (is_link) AS link_count, count(*) FILTER (NOT is_link) AS move_count
    FROM (SELECT page, target, true AS is_link FROM links
          UNION ALL SELECT page, target, false FROM views WHERE pause <= 1800e6)
    WHERE page <> target AND page IN (SELECT page FROM graph) AND target IN (SELECT page FROM graph)
    GROUP BY ALL)
SELECT *, move_count / nullif(sum(move_count) OVER (PARTITION BY source_page), 0) AS move_share
FROM pairs"""
