"""Decision trees and random forests that keep both the data and the model distributed.

Training rows are aggregated into weighted cells, one per distinct combination of features and
label, and each tree gets its own resample of them. All trees are grown together, up to
``PAGE_LEVELS`` levels per pass, from histograms merged across tasks. The model is stored as a table
of pages, where a page is the subtree grown below one node in one pass. Scoring takes one join per
tier of pages and traverses each page with column expressions. The same algorithm runs at any scale.

MLlib's trees are unsuitable here: they are limited to depth 30, keep the whole model on one
machine, and build a dense label-by-value histogram at every node, which is slow with many labels.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructType

from pagetide.ml.growth import MAX_FEATURES, NODE_ID_LIMIT, PAGE_SCHEMA, TreeGrowthPass
from pagetide.ml.parcels import deserialize_records
from pagetide.runtime.folders import Folder
from pagetide.runtime.metrics import observe_metrics
from pagetide.runtime.scratch import Snapshot, scratch_scope
from pagetide.runtime.session import (
    default_settings,
    partition_defaults,
    run_concurrently,
)
from pagetide.runtime.sizes import get_broadcast_threshold, get_shuffle_partitions

PAGE_LEVELS = 10
# Maximum cells per block, which bounds task memory, and the minimum number of blocks.
BLOCK_CELLS = 250_000
MIN_BLOCKS = 4
MIN_ROWS_PER_TASK = 20_000

_PAGE_BYTES, _NODE_BYTES = 160, 29
_LABELS_SCHEMA = "label long, predicted string"


class EmptyTrainingSetError(ValueError):
    """Raised when there are no rows to train on."""


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters. The defaults produce a single unpruned decision tree.

    Attributes:
        trees: number of trees, combined by majority vote.
        max_depth: maximum number of splits from root to leaf; None for no limit.
        features_per_split: number of features randomly sampled at each node; None for all.
        bootstrap: whether each tree is trained on its own bootstrap sample.
        rows_per_tree: with ``bootstrap``, a cap on the expected sample size per tree. Rows are
            sampled uniformly and independently for each tree. None for the training set size.
        seed: random seed. Sampling does not depend on row order or partitioning.
    """

    trees: int = 1
    max_depth: int | None = None
    features_per_split: int | None = None
    bootstrap: bool = False
    rows_per_tree: int | None = None
    seed: int = 0


class Forest:
    """A trained model over at most 63 integer features, stored in a folder."""

    def __init__(self, folder: Folder):
        metadata = json.loads((folder / "forest.json").read_text())
        self.features: list[str] = metadata["features"]
        self.importances: dict[str, float] = metadata["importances"]
        self.tiers: list[dict[str, int]] = metadata["tiers"]
        self._settings = ForestSettings(**metadata["settings"])
        self._folder = folder

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        settings: ForestSettings,
        folder: Folder,
    ) -> "Forest":
        """Fit a classifier for the string column ``label``, using ``weight`` as a frequency weight.

        Features must be non-null. A feature's distinct (value, label) pairs must fit in one task.
        """
        spark = rows.sparkSession
        features = list(features)
        if len(features) >= MAX_FEATURES:
            raise ValueError(f"there must be fewer than {MAX_FEATURES} features")
        with scratch_scope(), default_settings(spark, partition_defaults(spark)):
            weight = F.sum("weight").alias("weight")
            cells = Snapshot(
                rows.groupBy(*features, "label").agg(weight), total=F.sum("weight")
            )
            if not cells.metrics["total"]:
                raise EmptyTrainingSetError("there are no rows to train on")
            tiers, gains = _grow_forest(cells, features, settings, folder)

        metadata = {
            "features": features,
            "importances": dict(zip(features, gains / (gains.sum() or 1), strict=True)),
            "tiers": tiers,
            "settings": vars(settings),
        }
        (folder / "forest.json").write_text(json.dumps(metadata))
        return cls(folder)

    def pages(self, tier: int) -> DataFrame:
        """Read the pages of one tier. Tier 0 pages start at the tree roots."""
        return self._read(f"pages/tier={tier}", from_arrow_schema(PAGE_SCHEMA))

    def predict(self, samples: Snapshot) -> DataFrame:
        """Add ``predicted`` to distinct rows by majority vote. Ties go to the smallest label."""
        columns = samples.rows.columns
        num_trees = self._settings.trees
        tree_ids = explode(sequence(lit(0), lit(num_trees - 1)))
        traversals = (
            _repartition_for_trees(samples, self._settings)
            .withColumn("tree", tree_ids)
            .withColumns(
                {
                    "page": col("tree") * (NODE_ID_LIMIT // num_trees),
                    "_values": array(*self.features),
                    # Keep this non-nullable, or Spark's null check would recompute every traversal.
                    "_vote": lit(0).cast("long"),
                }
            )
        )
        for tier_index, tier in enumerate(self.tiers):
            size_bytes = tier["pages"] * _PAGE_BYTES + tier["nodes"] * _NODE_BYTES
            can_broadcast = size_bytes <= get_broadcast_threshold(
                traversals.sparkSession
            )
            pages = self.pages(tier_index).hint(
                "broadcast" if can_broadcast else "merge"
            )
            traversals = _traverse_pages(
                traversals.join(pages, "page", "left"), tier["levels"], columns
            )
            # This coalesce merges no partitions. It breaks up whole-stage codegen, because a method
            # spanning several tiers would be too large for the JVM to JIT-compile.
            traversals = traversals.coalesce(2**30)

        vote_counts = traversals.groupBy(*columns, col("_vote").alias("label")).count()
        labeled_votes = vote_counts.join(self._read("labels", _LABELS_SCHEMA), "label")
        majority_label = F.min(struct(-col("count"), "predicted"))["predicted"]
        return labeled_votes.groupBy(columns).agg(majority_label.alias("predicted"))

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self._folder.spark.read.schema(schema).parquet(
            (self._folder / name).path
        )


def _grow_forest(
    cells: Snapshot, features: list[str], settings: ForestSettings, folder: Folder
) -> tuple[list[dict[str, int]], np.ndarray]:
    """Train the trees and write their labels and pages.

    Returns the size of each tier and the total impurity decrease per feature.
    """
    spark = cells.rows.sparkSession
    needs_int64 = any(
        cells.rows.schema[name].dataType == LongType() for name in features
    )
    growth = TreeGrowthPass(
        features=len(features),
        value_type="i8" if needs_int64 else "i4",
        blocks=_estimate_block_count(cells, settings),
        depth=0,
        levels=_levels_in_next_pass(0, settings.max_depth),
        features_per_split=settings.features_per_split or len(features),
        max_depth=settings.max_depth,
        seed=settings.seed,
    )
    kind = col("kind")
    metrics = {
        "open_blocks": count_if(kind == "cells"),
        "gains": collect_list(when(kind == "gains", col("records"))),
    }
    rows = _select_training_columns(cells, features, settings)
    sample_rate = min(
        1.0, (settings.rows_per_tree or math.inf) / cells.metrics["total"]
    )

    def run_pass(growth: TreeGrowthPass, parcels: DataFrame) -> Snapshot:
        result = Snapshot(growth.run(parcels), **metrics)
        # If every bootstrap sample is empty, fall back to training all trees on all rows.
        return (
            result
            if result.count
            else run_pass(growth, growth.start(rows, settings.trees))
        )

    # Write the output of each pass concurrently with the next pass.
    labels = cells.rows.select(
        _label_hash(), col("label").alias("predicted")
    ).distinct()
    pending_write = partial(labels.write.parquet, (folder / "labels").path)
    sizes = []
    gains = []
    parcels = growth.start(
        rows, settings.trees, sample_rate if settings.bootstrap else None
    )
    while True:
        result, size = run_concurrently(
            spark, partial(run_pass, growth, parcels), pending_write
        )
        sizes.append(size)
        gains += [
            deserialize_records(blob, np.float64)
            for blob in sorted(result.metrics["gains"])
        ]
        parcels, depth = result.rows, growth.depth + growth.levels
        pending_write = partial(
            _write_tier, growth, parcels, folder / f"pages/tier={len(sizes) - 1}"
        )
        if not result.metrics["open_blocks"]:
            return [*sizes[1:], pending_write()], np.sum(gains, axis=0)
        growth = replace(
            growth, depth=depth, levels=_levels_in_next_pass(depth, settings.max_depth)
        )


def _levels_in_next_pass(depth: int, max_depth: int | None) -> int:
    """Return how many levels to grow next, dividing the remaining levels evenly across passes."""
    remaining_levels = PAGE_LEVELS if max_depth is None else max_depth + 1 - depth
    return math.ceil(remaining_levels / math.ceil(remaining_levels / PAGE_LEVELS))


def _estimate_block_count(cells: Snapshot, settings: ForestSettings) -> int:
    sample_size = settings.rows_per_tree if settings.bootstrap else None
    num_cells = settings.trees * min(cells.count, sample_size or math.inf)
    num_tasks = min(
        num_cells // MIN_ROWS_PER_TASK, _max_concurrent_tasks(cells.rows.sparkSession)
    )
    return max(MIN_BLOCKS, num_tasks, math.ceil(num_cells / BLOCK_CELLS))


def _max_concurrent_tasks(spark: SparkSession) -> int:
    """Return the available parallelism. Any more tasks would only add startup overhead."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def _select_training_columns(
    cells: Snapshot, features: list[str], settings: ForestSettings
) -> DataFrame:
    key = xxhash64(lit(settings.seed), "label", *features).alias("key")
    weight = col("weight").cast("long")
    return _repartition_for_trees(cells, settings).select(
        key, _label_hash(), weight, *features
    )


def _write_tier(
    growth: TreeGrowthPass, grown: DataFrame, folder: Folder
) -> dict[str, int]:
    metrics = {"pages": count("*"), "nodes": F.sum(F.size("moves"))}
    pages, observation = observe_metrics(growth.pages(grown), metrics)
    pages.write.parquet(folder.path)
    return {"levels": growth.levels, **observation.get}


def _traverse_pages(
    traversals: DataFrame, num_levels: int, columns: list[str]
) -> DataFrame:
    """Advance each row through its joined page until it reaches a leaf or the next page."""
    move = get("moves", "_at")
    goes_right = get("_values", move.bitwiseAND(MAX_FEATURES - 1)) > get(
        "thresholds", "_at"
    )
    next_node = shiftright(move, MAX_FEATURES.bit_length() - 1) + goes_right.cast("int")
    traversals = traversals.withColumn("_at", lit(0))
    for _ in range(num_levels):
        traversals = traversals.withColumn("_at", next_node)
    # A row at a leaf gets a page ID that matches no tier and is unique to it, to avoid join skew.
    sentinel_page = xxhash64("tree", *columns).bitwiseOR(lit(-(2**63)))
    return traversals.select(
        *columns,
        "tree",
        "_values",
        coalesce(expr("exits[_at]"), sentinel_page).alias("page"),
        expr("coalesce(labels[_at], _vote) AS _vote"),
    )


def _repartition_for_trees(snapshot: Snapshot, settings: ForestSettings) -> DataFrame:
    """Repartition the rows into enough partitions to process one copy of each row per tree."""
    if settings.trees == 1:
        return snapshot.rows
    target_partitions = math.ceil(
        (snapshot.count * settings.trees + 1) / MIN_ROWS_PER_TASK
    )
    num_partitions = min(
        target_partitions, _max_concurrent_tasks(snapshot.rows.sparkSession)
    )
    return snapshot.rows.repartition(num_partitions, *snapshot.rows.columns)


def _label_hash() -> Column:
    return xxhash64("label").alias("label")
