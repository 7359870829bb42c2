"""PageRank by power iteration."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    sequence,
    when,
    xxhash64,
)

from pagetide.operators.joins import KeyCounts, skew_aware_join
from pagetide.operators.links import node_edges, with_node_ids
from pagetide.operators.ranking import top
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.session import (
    default_settings,
    partition_defaults,
    run_concurrently,
)
from pagetide.schemas import DOUBLE, INT, schema_of

log = logging.getLogger(__name__)

DAMPING = 0.85
THRESHOLD = 0.005
# Maximum iterations between snapshots. Bounds the recomputation after an executor is lost.
ITERATIONS_PER_SNAPSHOT = 5
# Iterations before the first snapshot. Enough for a uniformly linked site to converge.
INITIAL_ITERATIONS = 3
# Approximate maximum number of links per adjacency row when building from an edge list.
ROW_LINKS = 100_000


class IterationStats(NamedTuple):
    """Total score and relative change in scores for one iteration."""

    number: int
    total_score: float
    relative_change: float


@dataclass(frozen=True)
class PageRankResult:
    """PageRank scores (``page``, ``score``) and per-iteration statistics.

    ``graph`` is a materialized copy of the input that can be reused without reading any HTML.
    """

    graph: DataFrame
    page_count: int
    scores: DataFrame
    iterations: list[IterationStats]

    def best(self, k: int = 5) -> DataFrame:
        """Return the top ``k`` pages by score with their rank, breaking ties by ascending name."""
        # Round first: floating-point summation order can make equal scores differ slightly.
        rounded_score = rint(col("score") * (self.page_count * 1e10))
        return top(self.scores, k, [rounded_score.desc(), "page"])

    def with_iteration_count(self) -> DataFrame:
        """Return the scores with the iteration count in a ``rounds`` column."""
        return self.scores.withColumn("rounds", lit(len(self.iterations)))

    def trace(self) -> DataFrame:
        """Return the per-iteration statistics as a DataFrame."""
        schema = schema_of(round_no=INT, total_score=DOUBLE, relative_change=DOUBLE)
        return create_local_df(self.scores.sparkSession, self.iterations, schema)


def compute_pagerank(
    graph: DataFrame, damping: float = DAMPING, threshold: float = THRESHOLD
) -> PageRankResult:
    """Run PageRank until the change in scores, relative to their sum, is below ``threshold``.

    Each of the n pages starts at 1/n. Its next score is ``(1 - damping) / n`` plus ``damping``
    times its incoming contributions, where each page splits its score evenly across its links to
    stored pages. Scores of dangling pages are not redistributed, so the total can fall below 1.
    """
    return compute_pagerank_from_nodes(with_node_ids(graph), damping, threshold)


def compute_pagerank_from_nodes(
    pages: Snapshot, damping: float, threshold: float
) -> PageRankResult:
    """Like :func:`compute_pagerank`, for a graph already materialized by ``with_node_ids``."""
    graph = pages.rows.drop("node")
    scores, iterations = _run_pagerank(
        lambda: _build_adjacency(pages.rows), pages, damping, threshold
    )
    page_scores = pages.rows.join(scores, "node").select("page", "score")
    return PageRankResult(graph, pages.count, page_scores, iterations)


def compute_pagerank_from_edges(
    pages: Snapshot, edges: DataFrame, damping: float, threshold: float
) -> DataFrame:
    """Score each node in ``pages`` using a materialized (``node``, ``other``) edge list.

    Handles skewed out-degrees by splitting the links of very large pages across several rows.
    """
    return _run_pagerank(
        lambda: _build_split_adjacency(pages.rows, edges), pages, damping, threshold
    )[0]


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``old_score`` (null for new pages) and ``new_score`` for each page in ``after``."""
    spark = before.sparkSession
    with default_settings(spark, partition_defaults(spark)):
        old_scores, new_scores = run_concurrently(
            spark,
            lambda: compute_pagerank(before).scores.withColumnRenamed(
                "score", "old_score"
            ),
            lambda: compute_pagerank(after).scores.withColumnRenamed(
                "score", "new_score"
            ),
        )
    return old_scores.join(new_scores, "page", "right")


def _run_pagerank(
    adjacency_factory: Callable[[], DataFrame],
    pages: Snapshot,
    damping: float,
    threshold: float,
) -> tuple[DataFrame, list[IterationStats]]:
    """Cache the adjacency list from ``adjacency_factory`` and iterate until convergence."""
    if not (0 <= damping < 1 and threshold > 0):
        raise ValueError(
            "the scores only settle with 0 <= damping < 1 and a positive threshold"
        )
    spark = pages.rows.sparkSession
    if not pages.count:
        return pages.rows.select("node", lit(0.0).alias("score")), []
    with default_settings(spark, partition_defaults(spark)):
        adjacency = adjacency_factory().persist()
        try:
            # Materialize the cache first so the planner knows its partitioning.
            adjacency.count()
            return _iterate_until_converged(adjacency, pages.count, damping, threshold)
        finally:
            adjacency.unpersist()


def _build_split_adjacency(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Like :func:`_build_adjacency`, but salt each node into ``parts`` rows keyed by ``part``."""
    degrees = KeyCounts(edges.groupBy("node").count())
    node_degrees = pages.select("node").join(degrees.rows, "node", "left").fillna(0)
    # IDs of materialized rows are stable across task retries and distinguish duplicate edges.
    edges_with_id = edges.select(
        "node", "other", monotonically_increasing_id().alias("number")
    )
    edges_with_degree = skew_aware_join(
        edges_with_id, degrees, "node", hot=degrees.hot_keys("node")
    )
    num_parts = greatest(ceil(col("count") / ROW_LINKS), lit(1))
    edge_hash = when(col("number").isNotNull(), xxhash64("number")).otherwise(0)
    return (
        edges_with_degree.unionByName(node_degrees, allowMissingColumns=True)
        .withColumns({"parts": num_parts, "part": pmod(edge_hash, num_parts)})
        .repartition("node", "part")
        .groupBy("node", "part", "parts", col("count").alias("link_count"))
        .agg(collect_list("other").alias("others"))
        .sortWithinPartitions("node", "part")
    )


def _build_adjacency(pages: DataFrame) -> DataFrame:
    """Return each ``node`` with its link targets (``others``) and out-degree (``link_count``).

    A page's links come from a single input row, so it is safe to collect them into one row.
    """
    return (
        node_edges(pages)
        .unionByName(pages.select("node"), allowMissingColumns=True)
        .repartition("node")
        .groupBy("node")
        .agg(collect_list("other").alias("others"), count("other").alias("link_count"))
        .sortWithinPartitions("node")
    )


def _iterate_until_converged(
    adjacency: DataFrame, page_count: int, damping: float, threshold: float
) -> tuple[DataFrame, list[IterationStats]]:
    nodes = adjacency.filter("part = 0") if "part" in adjacency.columns else adjacency
    scores = nodes.select("node", lit(1 / page_count).alias("score"))
    iterations: list[IterationStats] = []
    total_score = 1.0
    previous_snapshot = None
    while True:
        steps = _estimate_remaining_iterations(iterations, threshold)
        snapshot = _run_iterations(
            scores, adjacency, steps, damping, (1 - damping) / page_count
        )
        if previous_snapshot:
            previous_snapshot.discard()
        previous_snapshot = snapshot
        for step in range(1, steps + 1):
            relative_change = snapshot.metrics[f"moved_{step}"] / total_score
            total_score = snapshot.metrics[f"total_{step}"]
            iterations.append(
                IterationStats(len(iterations) + 1, total_score, relative_change)
            )
            log.info("iteration %d: total score %.8f, change %.6f", *iterations[-1])
            scores = snapshot.rows.select("node", col(f"score_{step}").alias("score"))
            if relative_change < threshold:
                return scores, iterations
        # In exact arithmetic, the change cannot exceed this bound.
        if 2 * damping ** len(iterations) / (1 - damping) < threshold:
            raise ArithmeticError(
                f"threshold {threshold} is finer than rounding errors allow"
            )


def _run_iterations(
    scores: DataFrame,
    adjacency: DataFrame,
    steps: int,
    damping: float,
    teleport_score: float,
) -> Snapshot:
    """Run ``steps`` iterations in one job, retaining each node's score from every iteration.

    Each iteration needs one shuffle of contributions, pre-aggregated by destination node. The
    output is co-partitioned with the adjacency list, so the sort-merge join adds no shuffle.
    A synthetic self-edge at position 0 carries a node's earlier scores forward without adding a
    contribution. A split adjacency list needs a second shuffle to replicate scores to each part.
    """
    history = scores.withColumnRenamed("score", "score_0")
    join_keys = [name for name in ("node", "part") if name in adjacency.columns]
    is_self = col("at") == 0
    destinations = posexplode(concat(array("node"), "others")).alias("at", "receiver")
    passthrough_aggs, metrics = [], {}
    if "part" in join_keys:
        history = history.join(
            adjacency.filter("part = 0").select("node", "parts"), "node"
        )
        passthrough_aggs.append(F.max(when(is_self, col("parts"))).alias("parts"))
    for step in range(1, steps + 1):
        if "part" in join_keys:
            part_ids = explode(sequence(lit(0), col("parts") - 1))
            history = history.withColumn("part", part_ids).drop("parts")
        old_col = f"score_{step - 1}"
        new_col = f"score_{step}"
        passthrough_aggs.append(F.max(when(is_self, col(old_col))).alias(old_col))
        contributions = F.sum(
            when(is_self, 0.0).otherwise(col(old_col) / col("link_count"))
        )
        history = (
            adjacency.join(history.hint("merge"), join_keys)
            .select("*", destinations)
            .groupBy(col("receiver").alias("node"))
            .agg(
                *passthrough_aggs,
                (teleport_score + damping * contributions).alias(new_col),
            )
        )
        metrics[f"total_{step}"] = F.sum(new_col)
        metrics[f"moved_{step}"] = F.sum(F.abs(col(new_col) - col(old_col)))
    return Snapshot(history, **metrics)


def _estimate_remaining_iterations(
    iterations: list[IterationStats], threshold: float
) -> int:
    """Estimate how many iterations to run next from the current convergence rate."""
    if not iterations:
        return INITIAL_ITERATIONS
    previous_change, last_change = (
        iteration.relative_change for iteration in iterations[-2:]
    )
    if last_change >= previous_change:
        return ITERATIONS_PER_SNAPSHOT
    remaining = math.ceil(
        math.log(threshold / last_change) / math.log(last_change / previous_change)
    )
    return min(max(remaining, 1), ITERATIONS_PER_SNAPSHOT)
