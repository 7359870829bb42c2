"""Array-backed label-weight histograms supporting addition, subtraction and split finding.

Each histogram belongs to one node and feature. Histograms are sparse: a *bin* exists only for
observed (value, label) pairs. A single array holds the bins of many histograms.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_DTYPE = np.dtype(
    [("histogram", "i8"), ("value", "i8"), ("label", "i8"), ("weight", "i8")]
)

# A histogram's majority label and best split, with the total weight on each side. The gain is
# NO_GAIN if there is no candidate split.
SPLIT_DTYPE = np.dtype(
    [
        ("histogram", "i8"),
        ("label", "i8"),
        ("threshold", "i8"),
        ("left", "i8"),
        ("right", "i8"),
        ("gain", "f8"),
        ("is_mixed", "?"),
    ],
    align=True,
)
NO_GAIN = -1.0


class Runs:
    """Runs of consecutive equal rows across the given columns, which must be non-empty."""

    def __init__(self, *columns: np.ndarray):
        is_first = np.zeros(len(columns[0]), bool)
        is_first[0] = True
        for column in columns:
            is_first[1:] |= column[1:] != column[:-1]
        self.first = np.flatnonzero(is_first)
        self.last = np.append(self.first[1:], len(is_first)) - 1
        self.of_row = np.cumsum(is_first) - 1

    def sums_so_far(self, values: np.ndarray) -> np.ndarray:
        """Return per-run cumulative sums of whole numbers, with no rounding error across runs."""
        if values.dtype.kind == "f":
            high = (values / 2**32).astype(np.int64)
            low = (values - high * 2.0**32).astype(np.int64)
            return self.sums_so_far(high) * 2.0**32 + self.sums_so_far(low)
        sums = np.cumsum(values)
        return sums - (sums[self.first] - values[self.first])[self.of_row]

    def is_greatest(self, values: np.ndarray) -> np.ndarray:
        return values == np.maximum.reduceat(values, self.first)[self.of_row]

    def first_greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the row index of the first maximum in each run."""
        max_idx = np.flatnonzero(self.is_greatest(values))
        return max_idx[np.searchsorted(max_idx, self.first)]


def merge_bins(bins: np.ndarray) -> np.ndarray:
    """Sum weights by (histogram, value, label), sort by that key and drop zero-weight bins."""
    if not len(bins):
        return bins
    key = _composite_sort_key(bins["histogram"], bins["value"], bins["label"])
    order = np.argsort(key)
    run_starts = Runs(key[order]).first
    merged = bins.take(order[run_starts])
    merged["weight"] = np.add.reduceat(bins["weight"][order], run_starts)
    return merged.compress(merged["weight"] != 0)


def find_best_splits(bins: np.ndarray) -> np.ndarray:
    """Find the split with the highest Gini gain for each histogram from :func:`merge_bins`.

    Weighted impurity is ``n - sum(n_label ** 2) / n``. The sums of squares are accumulated bin by
    bin, which avoids a dense label-by-value matrix. Ties go to the most balanced split.
    """
    histograms = Runs(bins["histogram"])
    weight = bins["weight"]
    key = _composite_sort_key(histograms.of_row, bins["label"])
    label_order = np.argsort(key, kind="stable")
    label_runs = Runs(key[label_order])
    label_cumsum = label_runs.sums_so_far(weight[label_order])
    label_sums = label_cumsum[label_runs.last][label_runs.of_row]
    label_left, label_total = np.empty((2, len(bins)))
    label_left[label_order], label_total[label_order] = label_cumsum, label_sums

    splits = np.zeros(len(histograms.first), SPLIT_DTYPE)
    splits["histogram"] = bins["histogram"][histograms.first]
    splits["label"] = bins["label"][label_order[histograms.first_greatest(label_sums)]]
    splits["is_mixed"] = (
        label_runs.of_row[histograms.first] != label_runs.of_row[histograms.last]
    )
    splits["gain"] = NO_GAIN
    boundaries = find_label_boundaries(bins)
    if not len(boundaries):
        return splits

    hist_idx = histograms.of_row[boundaries]
    cum_weights, cross_terms = map(
        histograms.sums_so_far, (weight, weight * label_total)
    )
    left = cum_weights[boundaries]
    total = cum_weights[histograms.last]
    squares = cross_terms[histograms.last]
    right = total[hist_idx] - left
    left_squares = histograms.sums_so_far(weight * (2 * label_left - weight))[
        boundaries
    ]
    right_squares = squares[hist_idx] - 2 * cross_terms[boundaries] + left_squares
    gain = left_squares / left + right_squares / right - (squares / total)[hist_idx]

    candidates = Runs(hist_idx)
    best = candidates.first_greatest(
        np.minimum(left, right) * candidates.is_greatest(gain)
    )
    lower = bins["value"][boundaries[best]]
    upper = bins["value"][boundaries[best] + 1]
    splits["threshold"][hist_idx[best]] = (lower & upper) + ((lower ^ upper) >> 1)
    splits["gain"][hist_idx[best]] = np.maximum(gain[best], 0)
    splits["left"][hist_idx[best]], splits["right"][hist_idx[best]] = (
        left[best],
        right[best],
    )
    return splits


def find_label_boundaries(bins: np.ndarray) -> np.ndarray:
    """Return the indices of the bins that immediately precede a candidate split point.

    The best split never lies between two pure values with the same label (Fayyad and Irani, 1992).
    """
    value_runs = Runs(bins["histogram"], bins["value"])
    is_pure = value_runs.first == value_runs.last
    run_ends = value_runs.last[:-1]
    same_histogram = bins["histogram"][run_ends] == bins["histogram"][run_ends + 1]
    same_pure_label = (
        is_pure[:-1]
        & is_pure[1:]
        & (bins["label"][run_ends] == bins["label"][run_ends + 1])
    )
    return run_ends[same_histogram & ~same_pure_label]


def _composite_sort_key(*columns: np.ndarray) -> np.ndarray:
    """Build one integer key per row that preserves the lexicographic order of the columns."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if key.max() >= 2**31:
            key = _rank_values(key)
        ranks = _rank_values(column)
        key = key * (ranks.max() + 1) + ranks
    return key


def _rank_values(column: np.ndarray) -> np.ndarray:
    """Map values to small, order-preserving integers starting at 0."""
    column = np.ascontiguousarray(column)
    if int(column.max()) - int(min_value := column.min()) < 1 << 20:
        return column - min_value
    return pd.factorize(column, sort=True, size_hint=1024)[0]
