"""Distributed tree training that grows all trees several levels per pass without moving samples.

A weighted sample (a *cell*) has integer features, a label and the total weight of the examples it
represents. Samples are partitioned into blocks. At every level, regardless of data size:

1. each block computes a partial histogram for every active node and candidate feature;
2. a shuffle groups the partials by histogram and spreads a node's histograms across tasks, which
   merge them and find the best split of each;
3. a shuffle returns the splits to the requesting blocks, which apply the best one to each node.

All data is exchanged as *messages*: one row per sender and receiver, holding a serialized array.

If nodes evaluate all features, histogram subtraction is used. The heavier child inherits its
parent's histogram, and only the lighter child's samples are counted and subtracted from it.

A node's ID is its cumulative weight offset within its level, with heavier children ordered first.
IDs are therefore unique within a level, and a heavier child has the same ID as its parent.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pagetide.ml.histograms import (
    BIN_DTYPE,
    SPLIT_DTYPE,
    NO_GAIN,
    Runs,
    find_best_splits,
    merge_bins,
)
from pagetide.ml.parcels import (
    MESSAGE_SCHEMA,
    iter_records_by_sender,
    read_records,
    kept,
    build_messages,
)
from pagetide.ml.resampling import sample_poisson

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A histogram ID is node ID * MAX_FEATURES + feature index.
MAX_FEATURES = 64
NODE_ID_LIMIT = 2**63 // MAX_FEATURES
# Sentinel threshold that routes every sample to the left.
NO_THRESHOLD = 2**63 - 1
# A task buffers at least this many incoming bins between intermediate merges.
MAX_PENDING_BINS = 1 << 20

# A page is a subtree stored in breadth-first order. Each entry of ``moves`` is the index of the
# node's first child (its own if it has none) * MAX_FEATURES + its feature index. A terminal node
# has either a label or an exit, which is the ID of the next page.
PAGE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "moves": pa.list_(pa.int32()),
        **dict.fromkeys(["thresholds", "labels", "exits"], pa.list_(pa.int64())),
    }
)

# Block-local node state. ``position`` is the node's 1-based heap index within its page. ``left``
# is the index of its first child in the block's array, or its own index if it has none.
# ``constant`` is a bitmask of the features known to be constant in the node.
_NODE_DTYPE = np.dtype(
    [
        *(
            (name, "i8")
            for name in ("node", "parent", "page", "constant", "threshold", "label")
        ),
        ("gain", "f8"),
        ("left", "i4"),
        ("position", "i4"),
        ("feature", "i1"),
        ("children", "i1"),
        ("is_mine", "?"),
    ],
    align=True,
)
# A split returned to a block. ``is_mine`` marks exactly one of the blocks sharing a node as owner.
_SPLIT_RESPONSE_DTYPE = np.dtype([("cut", SPLIT_DTYPE), ("is_mine", "?")], align=True)


@dataclass(frozen=True)
class TreeGrowthPass:
    """A pass that grows a subtree (a *page*) of ``levels`` levels below each node at ``depth``.

    Attributes:
        features: the number of features.
        value_type: the NumPy dtype of the feature values.
        blocks: the number of blocks, which is also the number of tasks per stage.
        features_per_split: the number of features randomly sampled per node. If all of them are
            constant, the node passes its samples to a single child, which picks from the rest.
        max_depth: the maximum tree depth; None for no limit.
    """

    features: int
    value_type: str
    blocks: int
    depth: int
    levels: int
    features_per_split: int
    max_depth: int | None = None
    seed: int = 0

    def start(
        self, df: DataFrame, num_trees: int, rate: float | None = None
    ) -> DataFrame:
        """Build the root-level messages from rows of ``key``, ``label``, ``weight`` and features.

        The key is a hash of the row. If ``rate`` is set, each tree samples an example
        Poisson(rate) times, so a row representing n examples gets weight Poisson(n * rate).
        """
        schema = from_arrow_schema(MESSAGE_SCHEMA)
        pickled = cloudpickle.dumps(self)
        sampled_df = df.mapInArrow(
            lambda batches: cloudpickle.loads(pickled)._deal(batches, num_trees, rate),
            schema,
        )
        blocks = self._dealt(sampled_df).groupBy("receiver")
        return blocks.applyInArrow(
            lambda table: cloudpickle.loads(pickled)._plant(table, num_trees), schema
        )

    def run(self, state_df: DataFrame) -> DataFrame:
        """Run this pass on the messages from :meth:`start` or from the previous pass.

        Returns the 'cells' and 'roots' messages for the next pass; if there are none, training is
        complete. Also returns the new 'nodes' for :meth:`pages` and each block's feature 'gains'.
        """
        # Pickle once, rather than in the closure of every step.
        schema = from_arrow_schema(MESSAGE_SCHEMA)
        pickled = cloudpickle.dumps(self)
        blocks = self._dealt(state_df.where("kind IN ('cells', 'roots')")).groupBy(
            "receiver"
        )

        def cogroup_with_splits(messages: DataFrame):
            responses = self._dealt(messages).mapInArrow(
                lambda batches: cloudpickle.loads(pickled)._answer(batches), schema
            )
            return blocks.cogroup(self._dealt(responses).groupBy("receiver"))

        def make_step(level: int):
            return lambda state, received: cloudpickle.loads(pickled)._step(
                state, received, level
            )

        first_step = make_step(0)
        messages = blocks.applyInArrow(lambda state: first_step(state, state), schema)
        for level in range(1, self.levels + 1):
            messages = cogroup_with_splits(messages).applyInArrow(
                make_step(level), schema
            )
        return messages

    def pages(self, messages: DataFrame) -> DataFrame:
        """Return one row per page of this pass, each with under ``2 ** (levels + 1)`` nodes."""
        nodes = self._dealt(messages.where("kind = 'nodes'")).groupBy("receiver")
        return nodes.applyInArrow(
            lambda table: self._bind(table), from_arrow_schema(PAGE_SCHEMA)
        )

    def task_of(self, histogram_ids: np.ndarray) -> np.ndarray:
        """Return the task that merges each histogram. A node's histograms map to adjacent tasks."""
        node_ids, feature_idx = np.divmod(histogram_ids, MAX_FEATURES)
        return (
            (pd.util.hash_array(node_ids) >> 1).astype(np.int64) - feature_idx
        ) % self.blocks

    @property
    def _subtracts(self) -> bool:
        return self.features_per_split >= self.features

    @property
    def _cell(self) -> np.dtype:
        """The dtype of a weighted sample. ``root`` indexes its page in the block's roots."""
        values_field = "values", self.value_type, (self.features,)
        return np.dtype(
            [("label", "i8"), ("weight", "i8"), values_field, ("root", "i4")],
            align=True,
        )

    @property
    def _drawn(self) -> np.dtype:
        return np.dtype([("key", "i8"), ("cell", self._cell)])

    def _dealt(self, messages: DataFrame) -> DataFrame:
        # Messages are few but expensive to process, so partition by ID to prevent coalescing.
        return messages.repartitionById(self.blocks, "receiver")

    def _deal(
        self, batches: Iterable[pa.RecordBatch], num_trees: int, rate: float | None
    ) -> Iterator[pa.RecordBatch]:
        """Route each tree's samples to a contiguous range of blocks, so it spans few of them."""
        for batch in batches:
            records = np.zeros(len(batch), self._drawn)
            keys = batch["key"].to_numpy()
            records["key"], records["cell"]["label"] = keys, batch["label"]
            records["cell"]["values"] = np.column_stack(batch.columns[-self.features :])
            resamples, weights = [], batch["weight"].to_numpy()
            for tree in range(num_trees):
                counts = (
                    weights
                    if rate is None
                    else sample_poisson(weights * rate, keys + tree)
                )
                resamples.append(sampled := records.compress(counts > 0))
                sampled["cell"]["root"], sampled["cell"]["weight"] = (
                    tree,
                    counts[counts > 0],
                )
            records = np.frombuffer(
                b"".join(sampled.tobytes() for sampled in resamples), self._drawn
            )
            slots = (
                records["cell"]["root"] * np.int64(self.blocks)
                + records["key"] % self.blocks
            )
            yield from build_messages(
                -1, slots // num_trees, "drawn", records
            ).to_batches()

    def _plant(self, messages: pa.Table, num_trees: int) -> pa.Table:
        """Initialize a block's samples and roots, sorted so that task retries are deterministic."""
        records = read_records(messages, "drawn", self._drawn)
        samples = records.take(np.lexsort([records["key"], records["cell"]["root"]]))[
            "cell"
        ].copy()
        tree_ids, samples["root"] = np.unique(samples["root"], return_inverse=True)
        roots = _create_root_nodes(
            tree_ids * np.int64(NODE_ID_LIMIT // num_trees), constant=0
        )
        return kept(messages["receiver"][0].as_py(), cells=samples, roots=roots)

    def _step(self, state: pa.Table, received: pa.Table, level: int) -> pa.Table:
        """Advance a block's samples to ``level``, then build histograms or finish the pass."""
        inherited = received.filter(pc.equal(received["kind"], "bins")).cast(
            MESSAGE_SCHEMA
        )
        if not len(state):
            return inherited if level < self.levels else inherited[:0]
        block_id = state["receiver"][0].as_py()
        samples = read_records(state, "cells", self._cell)
        if level:
            nodes = read_records(received, "nodes", _NODE_DTYPE)
            assignments = read_records(received, "places", np.int32)
            if len(
                responses := read_records(received, "answers", _SPLIT_RESPONSE_DTYPE)
            ):
                nodes = self._split(nodes.copy(), responses, level - 1)
            values = samples["values"][
                np.arange(len(samples)), nodes["feature"].take(assignments)
            ]
            assignments = nodes["left"].take(assignments) + (
                values > nodes["threshold"].take(assignments)
            )
        else:
            nodes = read_records(state, "roots", _NODE_DTYPE)
            assignments = samples["root"]
        is_active = (np.bincount(assignments, minlength=len(nodes)) > 0) & (
            nodes["position"] >> level > 0
        )
        if level == self.levels:
            return self._finish(block_id, samples, nodes, assignments, is_active)

        feature_mask = np.zeros((len(nodes), self.features), bool)
        feature_mask[is_active] = self._draws(nodes.compress(is_active), level)
        node_idx, feature_idx = np.nonzero(feature_mask)
        requests = nodes["node"][node_idx] * MAX_FEATURES + feature_idx
        bins = self._count(samples, nodes, assignments, feature_mask)
        outgoing = [
            build_messages(block_id, self.task_of(bins["histogram"]), "bins", bins),
            build_messages(block_id, self.task_of(requests), "asks", requests),
            kept(block_id, nodes=nodes, places=assignments),
        ]
        return pa.concat_tables([inherited, *outgoing])

    def _count(
        self,
        samples: np.ndarray,
        nodes: np.ndarray,
        assignments: np.ndarray,
        feature_mask: np.ndarray,
    ) -> np.ndarray:
        """Build a block's partial histograms of candidate features, or deltas to inherited ones."""
        if self._subtracts:
            feature_mask = feature_mask & (nodes["node"] != nodes["parent"])[:, None]
        sample_idx, feature_idx = np.divmod(
            np.flatnonzero(feature_mask.take(assignments, axis=0)), self.features
        )
        bins = np.empty(len(sample_idx), BIN_DTYPE)
        bins["histogram"] = (
            assignments[sample_idx] * np.int64(self.features) + feature_idx
        )
        bins["value"] = samples["values"][sample_idx, feature_idx]
        bins["label"], bins["weight"] = (
            samples["label"][sample_idx],
            samples["weight"][sample_idx],
        )
        bins = merge_bins(bins)
        node_idx, feature_idx = np.divmod(bins["histogram"], self.features)
        bins["histogram"] = nodes["node"][node_idx] * MAX_FEATURES + feature_idx
        if not self._subtracts:
            return bins
        parent_deltas = bins.copy()
        parent_deltas["histogram"] = (
            nodes["parent"][node_idx] * MAX_FEATURES + feature_idx
        )
        parent_deltas["weight"] *= -1
        return np.concatenate(
            [bins, parent_deltas.compress(parent_deltas["histogram"] >= 0)]
        )

    def _answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge this task's histograms and send their best splits to the requesting blocks."""
        bins = [np.empty(0, BIN_DTYPE)]
        requests = []
        requesters = []
        for batch in filter(len, batches):
            task_id = batch["receiver"][0].as_py()
            yield batch.filter(pc.is_in(batch["kind"], pa.array(["nodes", "places"])))
            for requester, histogram_ids in iter_records_by_sender(
                batch, "asks", np.int64
            ):
                requests.append(histogram_ids)
                requesters.append(np.full(len(histogram_ids), requester))
            bins.append(read_records(batch, "bins", BIN_DTYPE))
            if sum(map(len, bins[1:])) > max(MAX_PENDING_BINS, len(bins[0])):
                bins = [merge_bins(np.concatenate(bins))]
        if not requests:
            return
        requests, requesters, bins = map(np.concatenate, (requests, requesters, bins))
        bins = merge_bins(bins)
        if self._subtracts:
            bins = bins.compress(np.isin(bins["histogram"], requests))
            yield from kept(task_id, bins=bins).to_batches()

        splits = find_best_splits(bins)
        split_idx = np.searchsorted(splits["histogram"], requests)
        owners = np.full(len(splits), self.blocks, requesters.dtype)
        np.minimum.at(owners, split_idx, requesters)
        responses = np.zeros(len(requests), _SPLIT_RESPONSE_DTYPE)
        responses["cut"], responses["is_mine"] = (
            splits.take(split_idx),
            requesters == owners[split_idx],
        )
        yield from build_messages(
            task_id, requesters, "answers", responses
        ).to_batches()

    def _split(
        self, nodes: np.ndarray, responses: np.ndarray, level: int
    ) -> np.ndarray:
        """Apply the best split to each node at ``level`` and append the child nodes."""
        responses = responses.take(np.argsort(responses["cut"]["histogram"]))
        splits = responses["cut"]
        node_ids, feature_idx = np.divmod(splits["histogram"], MAX_FEATURES)
        node_runs = Runs(node_ids)
        best_idx = node_runs.first_greatest(splits["gain"])
        best = responses.take(best_idx)["cut"]
        start = np.argmax(nodes["position"] >> level > 0)
        node_idx = start + pd.Index(nodes["node"][start:]).get_indexer(
            node_ids[best_idx]
        )

        constant_bits = np.where(splits["gain"] == NO_GAIN, 1 << feature_idx, 0)
        constant = nodes["constant"][node_idx] | np.bitwise_or.reduceat(
            constant_bits, node_runs.first
        )
        has_children = best["is_mixed"] & (constant != (1 << self.features) - 1)
        has_children &= self.depth + level != self.max_depth
        is_split = has_children & (best["gain"] != NO_GAIN)
        updates = {
            "label": best["label"],
            "constant": constant,
            "feature": np.where(is_split, feature_idx[best_idx], 0),
            "threshold": np.where(is_split, best["threshold"], NO_THRESHOLD),
            "gain": np.where(is_split, best["gain"], 0),
            "children": has_children.astype(int) + is_split,
            "is_mine": responses["is_mine"][best_idx],
        }
        for name, column in updates.items():
            nodes[name][node_idx] = column

        split_idx, is_right = np.nonzero(np.column_stack([has_children, is_split]))
        parents = nodes.take(node_idx[split_idx])
        children = _leaves(len(split_idx), start=len(nodes))
        nodes["left"][node_idx[has_children]] = children["left"][is_right == 0]
        is_lighter = is_right == (best["left"] >= best["right"])[split_idx]
        heavier_weight = np.maximum(best["left"], best["right"])[split_idx]
        children["node"] = parents["node"] + is_lighter * heavier_weight
        children["position"] = 2 * parents["position"] + is_right
        children["parent"], children["page"] = parents["node"], parents["page"]
        children["constant"] = parents["constant"]
        children["is_mine"] = parents["is_mine"] & (level + 1 == self.levels)
        return np.frombuffer(nodes.tobytes() + children.tobytes(), _NODE_DTYPE)

    def _draws(self, nodes: np.ndarray, level: int) -> np.ndarray:
        """Return each node's candidate feature mask, sampling non-constant features by hash."""
        feature_idx = np.arange(self.features)
        may_vary = nodes["constant"][:, None] >> feature_idx & 1 == 0
        if self._subtracts:
            return may_vary
        salt = np.random.default_rng(
            [self.seed % 2**64, self.depth + level]
        ).integers(2**63)
        histogram_ids = nodes["node"][:, None] * MAX_FEATURES + feature_idx
        hashes = pd.util.hash_array(histogram_ids.ravel() ^ salt).reshape(
            may_vary.shape
        )
        hashes[~may_vary] = np.iinfo(np.uint64).max
        return may_vary & (hashes <= np.sort(hashes)[:, [self.features_per_split - 1]])

    def _finish(
        self,
        block_id: int,
        samples: np.ndarray,
        nodes: np.ndarray,
        assignments: np.ndarray,
        is_active: np.ndarray,
    ) -> pa.Table:
        """Emit the block's owned nodes and gains, and assign active samples to the next roots."""
        owned_nodes = nodes.compress(nodes["is_mine"])
        gains = np.bincount(
            owned_nodes["feature"], owned_nodes["gain"], self.features
        ).astype(np.float64)
        messages = [
            build_messages(
                block_id,
                self.task_of(owned_nodes["page"] * MAX_FEATURES),
                "nodes",
                owned_nodes,
            ),
            kept(block_id, gains=gains),
        ]
        if is_active.any():
            active_samples = samples.compress(is_active[assignments])
            active_samples["root"] = (np.cumsum(is_active) - 1)[
                assignments[is_active[assignments]]
            ]
            roots = _create_root_nodes(
                nodes["node"][is_active], nodes["constant"][is_active]
            )
            messages.append(kept(block_id, cells=active_samples, roots=roots))
        return pa.concat_tables(messages)

    def _bind(self, messages: pa.Table) -> pa.Table:
        nodes = read_records(messages, "nodes", _NODE_DTYPE)
        nodes = nodes.take(np.lexsort([nodes["position"], nodes["page"]]))
        page_runs = Runs(nodes["page"])
        child_counts = nodes["children"].astype(np.int64)
        local_idx = np.arange(len(nodes)) - page_runs.first[page_runs.of_row]
        left_idx = np.where(
            child_counts > 0,
            page_runs.sums_so_far(child_counts) - child_counts + 1,
            local_idx,
        )
        is_exit = nodes["position"] >> self.levels > 0
        columns = [
            pa.array(left_idx * MAX_FEATURES + nodes["feature"], pa.int32()),
            pa.array(nodes["threshold"]),
            pa.array(nodes["label"], mask=is_exit | (child_counts > 0)),
            pa.array(nodes["node"], mask=~is_exit),
        ]
        offsets = np.append(page_runs.first, len(nodes)).astype(np.int32)
        list_arrays = (pa.ListArray.from_arrays(offsets, column) for column in columns)
        return pa.table(
            [nodes["page"][page_runs.first], *list_arrays], schema=PAGE_SCHEMA
        )


def _leaves(count: int, start: int) -> np.ndarray:
    """Create ``count`` leaf nodes with consecutive indices beginning at ``start``."""
    nodes = np.zeros(count, _NODE_DTYPE)
    nodes["left"], nodes["threshold"] = start + np.arange(count), NO_THRESHOLD
    return nodes


def _create_root_nodes(page_ids: np.ndarray, constant: np.ndarray | int) -> np.ndarray:
    nodes = _leaves(len(page_ids), start=0)
    nodes["node"] = nodes["page"] = page_ids
    nodes["constant"], nodes["parent"], nodes["position"] = constant, -1, 1
    return nodes
