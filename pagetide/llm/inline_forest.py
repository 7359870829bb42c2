"""Inference for a small binary random forest classifier as a column expression.

MLlib scores whole rows, so values nested in a document would have to be exploded and joined back.
Embedding the forest as a literal in the query plan allows them to be scored in place.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aggregate, array_repeat, lit, when

from pagetide.functions.binding import bind_once
from pagetide.runtime.literals import nested_literal
from pagetide.runtime.scratch import create_scratch_folder, scratch_scope

_NODES_SCHEMA = """roots array<int>, feature array<int>, threshold array<double>,
            left array<int>, right array<int>, share array<double>"""


@dataclass(frozen=True)
class InlineForest:
    """A random forest stored as parallel arrays indexed by node.

    Each tree in ``roots`` has fewer than ``2 ** (depth + 1)`` nodes. Traversal goes ``left`` when
    the value of a node's ``feature`` is at most its ``threshold``. Both child indices of a leaf
    point to the leaf itself, and ``share`` is the fraction of its training rows with label 1.
    """

    depth: int
    roots: list[int]
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    share: list[float]

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "InlineForest":
        """Convert a model with continuous features by saving it and reading back its nodes."""
        with scratch_scope():
            model_dir = create_scratch_folder(spark) / "model"
            model.save(model_dir.path)
            node_data = spark.read.parquet((model_dir / "data").path).select(
                "treeID", "nodeData.*"
            )
            nodes = sorted(node_data.collect(), key=lambda node: (node.treeID, node.id))
        node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}

        def get_child_indices(side: str) -> list[int]:
            return [
                node_index.get((node.treeID, node[side]), i)
                for i, node in enumerate(nodes)
            ]

        return cls(
            depth=model.getMaxDepth(),
            roots=[i for i, node in enumerate(nodes) if node.id == 0],
            feature=[max(node.split.featureIndex, 0) for node in nodes],
            threshold=[
                (node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes
            ],
            left=get_child_indices("leftChild"),
            right=get_child_indices("rightChild"),
            share=[
                node.impurityStats[1] / (sum(node.impurityStats) or 1) for node in nodes
            ],
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array, averaged over all trees."""
        levels = array_repeat(lit(0), self.depth)

        def sum_leaf_probabilities(nodes: Column, values: Column) -> Column:
            def select_child(node_idx: Column, _: Column) -> Column:
                goes_left = values[nodes.feature[node_idx]] <= nodes.threshold[node_idx]
                return when(goes_left, nodes.left[node_idx]).otherwise(
                    nodes.right[node_idx]
                )

            return aggregate(
                nodes.roots,
                lit(0.0),
                lambda acc, root: acc
                + nodes.share[aggregate(levels, root, select_child)],
            )

        forest_literal = nested_literal(vars(self), _NODES_SCHEMA)
        total = bind_once(
            forest_literal,
            lambda nodes: bind_once(features, partial(sum_leaf_probabilities, nodes)),
        )
        return total / len(self.roots)
