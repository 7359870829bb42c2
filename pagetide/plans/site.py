"""Site jobs: link and text analysis, site generation and uploads."""

import logging
from dataclasses import dataclass

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from pagetide.operators import links, words
from pagetide.operators.corpus import generate_pages
from pagetide.operators.pagerank import (
    DAMPING,
    THRESHOLD,
    PageRankResult,
    compute_pagerank_from_nodes,
)
from pagetide.operators.pages import SITE_PREFIX, numbered_pages, staged_objects
from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import VersionedOutput
from pagetide.runtime.session import run_concurrently
from pagetide.sources.files import read_html_files, read_numbered_files, write_files
from pagetide.sources.tables import UpsertTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Site:
    """Input source for a site's pages. Set exactly one of ``folder``, ``bucket`` or ``table``.

    Attributes:
        folder: Directory of HTML files, read non-recursively.
        bucket: Root of a file tree or object store containing the site under ``prefix``.
        table: DataFrame of stored objects containing the site under ``prefix``.
        skipped: Accumulator counting numbered files skipped because they could not be opened.
        listed: If True, discover numbered files by listing; otherwise probe each file number.
    """

    folder: str | None = None
    bucket: str | None = None
    table: DataFrame | None = None
    prefix: str = SITE_PREFIX
    skipped: Accumulator | None = None
    listed: bool = True

    def __post_init__(self):
        if (
            sum(source is not None for source in (self.folder, self.bucket, self.table))
            != 1
        ):
            raise ValueError("name exactly one source: a folder, a bucket or a table")
        if self.folder is not None:
            object.__setattr__(self, "prefix", "")

    def html_objects(self, spark: SparkSession) -> DataFrame:
        """Return objects that include all of the site's HTML pages."""
        if self.table is not None:
            return self.table
        root = self.folder or self.bucket
        return read_html_files(spark, root, self.prefix, recursive=self.folder is None)

    def numbered_objects(self, spark: SparkSession, num_files: int | None) -> DataFrame:
        """Return objects that include every readable ``N.html`` page with N < ``num_files``."""
        if self.table is not None:
            return self.table
        root = self.folder or self.bucket
        return read_numbered_files(
            spark, root, self.prefix, num_files, self.skipped, listed=self.listed
        )


@dataclass(frozen=True)
class LinkAnalysis:
    """Out-degree and in-degree statistics and PageRank results for a site."""

    degree_summary: DataFrame
    pagerank: PageRankResult

    def report(self, k: int = 5) -> DataFrame:
        """Return degree statistics and the top ``k`` pages as ``(section, item, figure)`` rows."""
        degree_stats = self.degree_summary.unpivot("direction", None, "item", "figure")
        top_pages = self.pagerank.best(k).select(lit("top"), "page", "score")
        return degree_stats.withColumnRenamed("direction", "section").union(top_pages)


def analyze_links(
    spark: SparkSession,
    site: Site,
    damping: float = DAMPING,
    threshold: float = THRESHOLD,
) -> LinkAnalysis:
    """Build the site's link graph once, then compute degree statistics and PageRank."""
    nodes = links.with_node_ids(
        links.build_strict_graph(site.html_objects(spark), site.prefix)
    )
    summary, pagerank = run_concurrently(
        spark,
        lambda: links.degree_summary(nodes.rows),
        lambda: compute_pagerank_from_nodes(nodes, damping, threshold),
    )
    log.info(
        "ranked %d pages in %d iterations",
        pagerank.page_count,
        len(pagerank.iterations),
    )
    return LinkAnalysis(summary, pagerank)


def most_linked_pages(
    spark: SparkSession, site: Site, num_files: int | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` numbered pages by out-degree and the top ``k`` targets by in-degree."""
    graph = links.build_lenient_graph(
        site.numbered_objects(spark, num_files), site.prefix, num_files
    )
    return links.top_sources_and_targets(graph, k)


def most_frequent_bigrams(
    spark: SparkSession, site: Site, num_files: int | None = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most frequent word bigrams in the numbered pages."""
    pages = numbered_pages(
        site.numbered_objects(spark, num_files), site.prefix, num_files
    )
    return words.top_bigrams(pages, k)


def upload(
    staged_files: DataFrame, store: UpsertTable, prefix: str = SITE_PREFIX
) -> int:
    """Atomically upsert the staged HTML files under ``prefix`` and return the file count.

    Existing objects with the same name are replaced. Only the staged files are written,
    regardless of the size of the store.
    """
    uploaded_count = store.upsert(staged_objects(staged_files, prefix))
    log.info("uploaded %d files to %s", uploaded_count, store.folder.path)
    return uploaded_count


def export_site_version(objects: DataFrame, output_folder: Folder) -> Folder:
    """Export the objects as a new version of the served file tree and return its root.

    ``VersionedOutput(output_folder).current()`` points to the previous version until all files
    have been written.
    """

    def write_version(staging_folder: Folder) -> None:
        staging_folder.create()
        log.info(
            "exported %d files to %s",
            write_files(objects, staging_folder.path),
            staging_folder.path,
        )

    return VersionedOutput(output_folder).publish(write_version)


def generate_site(
    store: UpsertTable,
    page_count: int,
    link_limit: int = 250,
    seed: int = 0,
    prefix: str = SITE_PREFIX,
) -> int:
    """Generate a site of linked pages and upload it."""
    pages = generate_pages(store.folder.spark, page_count, link_limit, seed)
    staged_files = pages.withColumns(
        {"file_path": col("page"), "modified_at": current_timestamp()}
    )
    return upload(staged_files, store, prefix)
