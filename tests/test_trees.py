"""Tests for tree and forest training, using brute-force search as a reference."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, floor, get, lit, rand

from pagetide.ml.forest import Forest, ForestSettings
from pagetide.ml.growth import MAX_FEATURES, NO_THRESHOLD, TreeGrowthPass
from pagetide.ml.histograms import (
    BIN_DTYPE,
    find_best_splits,
    find_label_boundaries,
    merge_bins,
)
from pagetide.ml.resampling import sample_poisson
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot, create_scratch_folder
from pagetide.runtime.session import run_concurrently
from pagetide.schemas import INT, LONG, STRING, schema_of
from tests.helpers import get_physical_plan, collect_rows

FEATURES = ["x", "y", "z"]
TRAINING_SCHEMA = schema_of(x=INT, y=INT, z=INT, label=STRING, weight=LONG)


def make_random_samples(
    seed: int, count: int = 200
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct points, noisy labels derived from x and y, and random weights; z is constant."""
    rng = np.random.default_rng(seed)
    points = np.unique(rng.integers([-20, 0, 7], [20, 30, 8], (count, 3)), axis=0)
    labels = 2 * (points[:, 0] > 0) + (points[:, 1] > 12)
    labels = np.where(
        rng.random(len(points)) < 0.2, rng.integers(0, 6, len(points)), labels
    )
    return points, labels, rng.integers(1, 1_000_000, len(points))


def weighted_gini_impurity(labels: np.ndarray, weights: np.ndarray) -> float:
    return weights.sum() - (np.bincount(labels, weights) ** 2).sum() / weights.sum()


def fit_brute_force_tree(
    points, labels, weights, depth: int
) -> tuple[np.ndarray, float]:
    """Evaluate every split at every node and return the predictions and total impurity decrease."""
    predictions = np.full(len(labels), np.bincount(labels, weights).argmax())
    split_masks = [
        column <= value for column in points.T for value in np.unique(column)[:-1]
    ]
    if not depth or not split_masks or len(set(labels)) == 1:
        return predictions, 0.0

    def split_impurity(left_mask: np.ndarray) -> float:
        return sum(
            weighted_gini_impurity(labels[mask], weights[mask])
            for mask in (left_mask, ~left_mask)
        )

    best_mask = min(split_masks, key=split_impurity)
    gain = weighted_gini_impurity(labels, weights) - split_impurity(best_mask)
    for mask in (best_mask, ~best_mask):
        predictions[mask], subtree_gain = fit_brute_force_tree(
            points[mask], labels[mask], weights[mask], depth - 1
        )
        gain += subtree_gain
    return predictions, gain


def make_training_df(spark, points, labels, weights):
    rows = zip(*points.T.tolist(), map(str, labels), weights.tolist(), strict=True)
    return create_local_df(spark, rows, TRAINING_SCHEMA)


def fit_and_predict(spark, train_df, settings, test_df=None) -> tuple[Forest, dict]:
    model = Forest.fit(train_df, FEATURES, settings, create_scratch_folder(spark))
    features_df = (train_df if test_df is None else test_df).select(FEATURES).distinct()
    return model, {
        row[:3]: row[3] for row in collect_rows(model.predict(Snapshot(features_df)))
    }


def build_histogram_bins(node_id: int, points, labels, weights) -> np.ndarray:
    bins = [
        (node_id * MAX_FEATURES + feature, value, label, weight)
        for point, label, weight in zip(points, labels, weights, strict=True)
        for feature, value in enumerate(point)
    ]
    return np.array(bins, BIN_DTYPE)


@pytest.mark.parametrize(
    "scale", [1, 10**5], ids=["millions of rows", "trillions of rows"]
)
def test_finds_best_split_for_each_node(scale):
    node_samples = [
        make_random_samples(seed, count=3 + 10 * seed) for seed in range(20)
    ]
    bins = np.concatenate(
        [
            build_histogram_bins(node_id, *samples)
            for node_id, samples in enumerate(node_samples)
        ]
    )
    bins["weight"] *= scale
    gains = (
        find_best_splits(merge_bins(bins))["gain"]
        .reshape(len(node_samples), -1)
        .max(axis=1)
        .clip(0)
        / scale
    )
    assert gains == pytest.approx(
        [fit_brute_force_tree(*samples, depth=1)[1] for samples in node_samples]
    )


def test_subtracting_child_histogram_from_parent_yields_sibling():
    bins = build_histogram_bins(0, *make_random_samples(0))
    child_bins = merge_bins(bins[:90])
    child_bins["weight"] *= -1
    assert (
        merge_bins(np.concatenate([child_bins, merge_bins(bins)])).tolist()
        == merge_bins(bins[90:]).tolist()
    )


def test_candidate_splits_are_limited_to_label_boundaries():
    labels = {0: [1], 1: [1], 2: [1], 3: [2], 4: [2], 5: [1, 2], 6: [2]}
    bins = np.array(
        [(0, value, label, 1) for value in labels for label in labels[value]], BIN_DTYPE
    )
    assert bins["value"][find_label_boundaries(bins)].tolist() == [2, 4, 5]


def test_node_histograms_are_distributed_across_tasks():
    growth_pass = TreeGrowthPass(
        4, "i4", blocks=4, depth=0, levels=1, features_per_split=4
    )
    assert sorted(growth_pass.task_of(np.arange(4))) == [0, 1, 2, 3]


def test_depth_twenty_tree_is_scored_with_three_joins_and_no_python_udfs(spark):
    # Each split isolates only the highest-weight sample.
    train_df = create_local_df(
        spark, [(x, 0, 0, str(x % 2), 3**x) for x in range(21)], TRAINING_SCHEMA
    )
    model = Forest.fit(
        train_df, FEATURES, ForestSettings(max_depth=20), create_scratch_folder(spark)
    )
    predictions_df = model.predict(Snapshot(train_df.select(FEATURES)))
    plan = get_physical_plan(predictions_df)
    assert (
        plan.count("Join [page") == 3 and "Python" not in plan and "Arrow" not in plan
    )
    assert sorted(collect_rows(predictions_df)) == [
        (x, 0, 0, str(x % 2)) for x in range(21)
    ]


@pytest.mark.parametrize(("page_levels", "block_cells"), [(8, 1000), (3, 20)])
def test_tree_matches_brute_force_reference(
    spark, monkeypatch, page_levels, block_cells
):
    monkeypatch.setattr("pagetide.ml.forest.PAGE_LEVELS", page_levels)
    monkeypatch.setattr("pagetide.ml.forest.BLOCK_CELLS", block_cells)
    samples = make_random_samples(0)
    model, predictions = fit_and_predict(
        spark, make_training_df(spark, *samples), ForestSettings(max_depth=4)
    )
    expected, _ = fit_brute_force_tree(*samples, depth=4)
    assert [int(predictions[tuple(point)]) for point in samples[0]] == expected.tolist()
    assert model.importances["z"] == 0 and sum(
        model.importances.values()
    ) == pytest.approx(1)


def test_unpruned_tree_grows_past_zero_gain_splits(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr("pagetide.ml.forest.PAGE_LEVELS", 2)
    magnitude = 2_000_000_000
    xor_rows = [
        (x, y, 0, str((x > 0) ^ (y > 0)), 1)
        for x in (-magnitude, magnitude)
        for y in (0, magnitude)
    ]
    _, predictions = fit_and_predict(
        spark, create_local_df(spark, xor_rows, TRAINING_SCHEMA), ForestSettings()
    )
    assert predictions == {row[:3]: row[3] for row in xor_rows}


def test_splits_at_midpoint_and_predicts_weighted_majority_label(spark):
    rows = [
        (0, 0, 0, "a", 4),
        (10, 0, 0, "b", 1),
        (10, 0, 0, "b", 1),
        (10, 0, 0, "c", 3),
    ]
    test_df = create_local_df(
        spark, [(x, 0, 0, "", 0) for x in (5, 6)], TRAINING_SCHEMA
    )
    _, predictions = fit_and_predict(
        spark, create_local_df(spark, rows, TRAINING_SCHEMA), ForestSettings(), test_df
    )
    assert predictions == {(5, 0, 0): "a", (6, 0, 0): "c"}


def test_large_forest_selects_root_split_independently_per_tree(spark):
    x = col("id") % 250
    y = floor(col("id") / 250)
    label = concat((x > 100).cast("string"), (y > 30).cast("string"))
    train_df = (
        spark.range(60_000)
        .select(x, y, x * 0, label, lit(1))
        .toDF(*TRAINING_SCHEMA.names)
    )
    settings = ForestSettings(
        trees=12, max_depth=1, features_per_split=1, bootstrap=True
    )
    pages_df = Forest.fit(
        train_df, FEATURES, settings, create_scratch_folder(spark)
    ).pages(0)
    root_splits = collect_rows(
        pages_df.select(get("moves", 0) % MAX_FEATURES, get("thresholds", 0))
    )
    assert len(root_splits) == 12 and set(root_splits) == {
        (0, 100),
        (1, 30),
        (0, NO_THRESHOLD),
    }


def test_rows_per_tree_limits_tree_size(spark):
    x = col("id")
    train_df = (
        spark.range(5000)
        .select(x, x * 0, x * 0, x.cast("string"), lit(1))
        .toDF(*TRAINING_SCHEMA.names)
    )
    settings = ForestSettings(trees=30, bootstrap=True, rows_per_tree=2)
    model, predictions = fit_and_predict(spark, train_df, settings)
    assert (
        len(model.tiers) == 1
        and model.tiers[0]["nodes"] < 200
        and len(predictions) == 5000
    )


def test_forest_depends_on_seed_but_not_row_order_or_block_count(spark, monkeypatch):
    train_df = make_training_df(spark, *make_random_samples(1))

    def train_with_seed(df, seed):
        settings = ForestSettings(
            10, max_depth=3, features_per_split=1, bootstrap=True, seed=seed
        )
        model, predictions = fit_and_predict(spark, df, settings)
        return model.importances["x"], predictions

    shuffled_df = train_df.repartition(5).sortWithinPartitions(rand(1))
    runs = [
        partial(train_with_seed, *args)
        for args in [(train_df, 1), (shuffled_df, 1), (train_df, 2)]
    ]
    (importance, predictions), shuffled_result, reseeded_result = run_concurrently(
        spark, *runs
    )
    assert shuffled_result == (pytest.approx(importance), predictions)
    assert reseeded_result[0] != pytest.approx(importance)
    monkeypatch.setattr("pagetide.ml.forest.MIN_BLOCKS", 13)
    assert train_with_seed(train_df, 1) == (pytest.approx(importance), predictions)


@pytest.mark.parametrize("rows", [0.05, 1, 2, 17, 1000])
def test_poisson_sample_mean_and_variance_match_row_count(rows):
    sampled_counts = sample_poisson(np.full(200_000, float(rows)), np.arange(200_000))
    mean = sampled_counts.mean()
    variance = sampled_counts.var()
    assert mean == pytest.approx(rows, rel=0.04) and variance == pytest.approx(
        rows, rel=0.08
    )
