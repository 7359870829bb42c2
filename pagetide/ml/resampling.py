"""Bootstrap sampling seeded by each sample's hash, independent of row order and partitioning."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sampling is exact up to this mean and approximate above it.
INVERSION_MEAN_THRESHOLD = 16


def sample_poisson(means: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample Poisson counts by inversion for small means, otherwise by Cornish-Fisher expansion."""
    hashes = pd.util.hash_array(seeds)
    counts = np.zeros(len(means), np.int64)
    pmf = np.exp(-means)
    residual = _bits_to_uniform(hashes) - pmf
    idx = np.flatnonzero((residual > 0) & (means <= INVERSION_MEAN_THRESHOLD))
    while len(idx):
        counts[idx] += 1
        pmf[idx] *= means[idx] / counts[idx]
        residual[idx] -= pmf[idx]
        idx = idx[(residual[idx] > 0) & (pmf[idx] > 0)]

    idx = np.flatnonzero(means > INVERSION_MEAN_THRESHOLD)
    angle = 2 * np.pi * _bits_to_uniform(pd.util.hash_array(hashes[idx]))
    normal = np.sqrt(-2 * np.log(_bits_to_uniform(hashes[idx]))) * np.cos(angle)
    counts[idx] = np.maximum(
        means[idx] + np.sqrt(means[idx]) * normal + (normal**2 + 2) / 6, 0
    )
    return counts


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> 11).view(np.int64) + 1) / 2**53
