"""Strongly connected components of a directed graph of any size.

Each node gets a random rank, and the minimum rank is propagated forward and backward along the
edges. A node whose upstream and downstream labels match is in the same component as the node that
label identifies. All members of a component share both labels, so an edge between nodes with
different labels is not on a cycle and is dropped. The remaining graph is processed again with new
ranks, for about log n iterations.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when, xxhash64

from pagetide.operators.joins import skew_aware_join
from pagetide.runtime.scratch import Snapshot

# Keep trimming sources and sinks while each pass removes at least this fraction of the edges.
MIN_TRIM_FRACTION = 0.1


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ID (``circle``) of each ``node`` on a cycle, ignoring self-loops.

    Edges run from ``node`` to ``other``. Node IDs are 64-bit integers, and a component is
    identified by the ID of one of its members.
    """
    remaining = Snapshot(
        edges.select("node", "other").filter("node != other").distinct()
    )
    components = [remaining.rows.limit(0).toDF("node", "circle")]
    for seed in count():
        if not (remaining := _trim_sources_and_sinks(remaining)).count:
            return reduce(DataFrame.union, components)
        labels = _propagate_min_labels(remaining.rows, seed)
        is_resolved = col("upstream") == col("downstream")
        components.append(labels.rows.filter(is_resolved).select("node", "upstream"))
        with remaining as previous:
            labelled = previous.rows
            for endpoint in ("node", "other"):
                label = when(~is_resolved, struct("upstream", "downstream")).alias(
                    f"at_{endpoint}"
                )
                labelled = skew_aware_join(
                    labelled,
                    labels.select(col("node").alias(endpoint), label),
                    endpoint,
                )
            remaining = Snapshot(
                labelled.filter("at_node = at_other").select("node", "other")
            )


def _trim_sources_and_sinks(edges: Snapshot) -> Snapshot:
    """Iteratively remove edges that start at a source node or end at a sink node."""
    while edges.count:
        with edges as previous:
            trimmed = previous.rows
            for endpoint, opposite in [("node", "other"), ("other", "node")]:
                opposite_nodes = previous.rows.select(
                    col(opposite).alias(endpoint)
                ).distinct()
                trimmed = skew_aware_join(
                    trimmed, opposite_nodes, endpoint, "left_semi"
                )
            edges = Snapshot(trimmed.select("node", "other"))
        if edges.count > previous.count * (1 - MIN_TRIM_FRACTION):
            break
    return edges


def _propagate_min_labels(edges: DataFrame, seed: int) -> Snapshot:
    """Label each ``node`` with the lowest-ranked nodes ``upstream`` and ``downstream`` of it.

    A node can be its own label. In each iteration it takes the lowest-ranked label among its own,
    its neighbours' and its current label's. The last is pointer jumping, which makes even long
    cycles converge in few iterations.
    """
    keys = ["forward", "node"]
    rank = xxhash64(lit(seed), "best")
    reversed_edges = edges.select(lit(False), "other", "node")
    arcs = (
        edges.select(lit(True), "node", "other")
        .union(reversed_edges)
        .toDF(*keys, "hearer")
    )

    def select_min_labels(candidates: DataFrame) -> Snapshot:
        min_labels = (
            candidates.toDF(*keys, "best")
            .groupBy(keys)
            .agg(min_by("best", rank).alias("best"))
        )
        return Snapshot(min_labels, total=F.sum(rank.cast("decimal(38)")))

    self_labels = arcs.select(*keys, "node").union(
        arcs.select("forward", "hearer", "hearer")
    )
    labels = select_min_labels(
        self_labels.union(arcs.select("forward", "hearer", "node"))
    )
    while True:
        with labels as previous:
            shortcuts = previous.rows.select("forward", "best", "node")
            messages = skew_aware_join(arcs.union(shortcuts), previous, keys, "inner")
            labels = select_min_labels(
                messages.select("forward", "hearer", "best").union(previous.rows)
            )
        if labels.metrics == previous.metrics:
            break
    upstream, downstream = (
        F.max(when(col("forward") == is_forward, col("best")))
        for is_forward in (True, False)
    )
    with labels as converged:
        node_labels = converged.rows.groupBy("node").agg(upstream, downstream)
        return Snapshot(node_labels.toDF("node", "upstream", "downstream"))
