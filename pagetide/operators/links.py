"""Build a site's link graph and compute its degree statistics.

A *graph* is an adjacency list: a DataFrame with one row per ``page`` and a ``links`` array of its
targets in document order. It includes duplicate links, self-links and broken links.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from pagetide.functions.html import (
    LENIENT_LINK_PATTERN,
    STRICT_LINK_PATTERN,
    extract_link_targets,
)
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.pages import (
    SITE_PREFIX,
    html_objects,
    numbered_pages,
    deduplicate_pages,
)
from pagetide.operators.quantiles import summarize
from pagetide.operators.ranking import top, top_k_per_group
from pagetide.runtime.scratch import Snapshot

QUINTILES = (20, 40, 60, 80, 100)


def build_strict_graph(objects: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Build a graph of all HTML pages under ``prefix``, even empty ones, by the strict pattern."""
    links = extract_link_targets(col("body"), STRICT_LINK_PATTERN).alias("links")
    candidates = html_objects(objects, prefix).select("page", "object_name", links)
    return deduplicate_pages(candidates).select("page", "links")


def build_lenient_graph(
    objects: DataFrame, prefix: str = SITE_PREFIX, num_files: int | None = None
) -> DataFrame:
    """Build a graph of the readable numbered pages, ignoring case and spacing in link markup."""
    links = extract_link_targets(col("body"), LENIENT_LINK_PATTERN).alias("links")
    return numbered_pages(objects, prefix, num_files).select("page", links)


def explode_edges(graph: DataFrame) -> DataFrame:
    """Return one row per link, with ``page``, a 1-based ``link_no`` and ``target``."""
    # A non-outer explode makes Spark add an empty-array filter that would extract the links again.
    exploded = graph.select("page", posexplode_outer("links").alias("at", "target"))
    return exploded.filter("target IS NOT NULL").select(
        "page", (col("at") + 1).alias("link_no"), "target"
    )


def weighted_edges(graph: DataFrame) -> DataFrame:
    """Return ``link_count`` and ``link_share`` per page and target, excluding broken links."""
    pages = Snapshot(graph).rows
    existing_targets = pages.select(col("page").alias("target"))
    valid_edges = skew_aware_join(
        explode_edges(pages), existing_targets, "target", "left_semi"
    )
    # The aggregation and window share one shuffle. A page's links came from one row, so fit a task.
    counts = (
        valid_edges.repartition("page")
        .groupBy("page", "target")
        .agg(count("*").alias("link_count"))
    )
    total = F.sum("link_count").over(Window.partitionBy("page"))
    return counts.withColumn("link_share", col("link_count") / total)


def with_node_ids(graph: DataFrame) -> Snapshot:
    """Add a unique numeric ``node`` ID to each page, which makes iterative algorithms cheaper."""
    return Snapshot(graph.withColumn("node", monotonically_increasing_id()))


def node_edges(pages: DataFrame) -> DataFrame:
    """Return the edges from ``node`` to ``other`` between the pages of :func:`with_node_ids`."""
    links = pages.select("node", explode("links").alias("page"))
    target_ids = pages.select("page", col("node").alias("other"))
    return skew_aware_join(links, target_ids, "page", "inner").drop("page")


def out_degrees(graph: DataFrame) -> DataFrame:
    """Return the out-degree of each page, including broken links."""
    return graph.select("page", size("links").cast("long").alias("out_links"))


def target_in_degrees(graph: DataFrame) -> DataFrame:
    """Return the in-degree of each link target, whether or not the page exists."""
    return explode_edges(graph).groupBy("target").agg(count("*").alias("link_count"))


def degrees(graph: DataFrame) -> DataFrame:
    """Return ``out_links`` and ``in_links`` for every page, including zero counts."""
    return (
        _compute_all_degrees(graph)
        .filter("out_links IS NOT NULL")
        .fillna({"in_links": 0})
    )


def degree_summary(graph: DataFrame) -> DataFrame:
    """Compute the mean, median, min, max and exact quintiles of the degrees per ``direction``."""
    percentiles = {
        "median": 0.5,
        **{f"p{percent}": percent / 100 for percent in QUINTILES},
    }
    counts = _unpivot_by_direction(Snapshot(degrees(graph)).rows)
    summary = summarize(counts, ["direction"], "link_count", percentiles)
    return summary.select(
        "direction", "mean", "median", "min", "max", *list(percentiles)[1:]
    )


def approx_degree_quintiles(graph: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate degree quintiles with a quantile sketch; the last one is the exact maximum."""
    probabilities = [percent / 100 for percent in QUINTILES[:-1]]
    lower_quintiles = percentile_approx(
        "link_count", probabilities, int(1 / rank_error)
    )
    estimates = (
        _unpivot_by_direction(degrees(graph))
        .groupBy("direction")
        .agg(
            count("*").alias("page_count"),
            array_append(lower_quintiles, F.max("link_count")).alias("estimate"),
        )
    )
    quintiles = arrays_zip(lit(list(QUINTILES)).alias("percent"), "estimate")
    exploded = estimates.select("direction", "page_count", inline(quintiles))
    return exploded.select("direction", "percent", "page_count", "estimate")


def top_sources(graph: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` pages by out-degree, breaking ties by ascending name."""
    return top(
        out_degrees(graph).toDF("page", "link_count"), k, [desc("link_count"), "page"]
    )


def top_targets(graph: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` targets by in-degree, existing or not, with ties ordered by name."""
    return top(target_in_degrees(graph), k, [desc("link_count"), "target"])


def top_sources_and_targets(graph: DataFrame, k: int = 5) -> DataFrame:
    """Compute both :func:`top_sources` and :func:`top_targets` in one pass over the pages."""
    counts = _unpivot_by_direction(_compute_all_degrees(graph)).filter(
        "link_count IS NOT NULL"
    )
    top_pages = top_k_per_group(counts, k, ["direction"], [desc("link_count"), "page"])
    return top_pages.select("direction", "page", "place", "link_count")


def _compute_all_degrees(graph: DataFrame) -> DataFrame:
    """Compute the out-degree and in-degree of every page and link target.

    ``out_links`` is null for missing pages, and ``in_links`` for pages with no inbound links. Each
    page is prepended to its own targets, so one pass and one aggregation produce both degrees.
    """
    exploded = graph.withColumn("size", size("links").cast("long")).select(
        "size", posexplode(concat(array("page"), "links")).alias("at", "page")
    )
    return exploded.groupBy("page").agg(
        F.max(when(col("at") == 0, col("size"))).alias("out_links"),
        F.sum(when(col("at") > 0, 1)).alias("in_links"),
    )


def _unpivot_by_direction(counts: DataFrame) -> DataFrame:
    renamed = counts.withColumnsRenamed(
        {"out_links": "outgoing", "in_links": "incoming"}
    )
    return renamed.unpivot("page", ["outgoing", "incoming"], "direction", "link_count")
