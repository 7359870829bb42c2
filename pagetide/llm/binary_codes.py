"""Iterative quantisation (ITQ) binary codes (Gong and Lazebnik, CVPR 2011), split into LSH keys."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagetide.llm.batches import lengths_to_offsets

MAX_PRINCIPAL_COMPONENTS = 128
ROTATION_ITERATIONS = 20
SKETCH_BITS = 64
# Smaller samples are padded with random vectors to avoid overfitting the codes to a few points.
MIN_SAMPLE_SIZE = 2048


@dataclass(frozen=True)
class CodeBook:
    """Hyperplanes through the centroid of L2-normalised vectors, one per bit of a binary code.

    The first ``SKETCH_BITS`` bits form a sketch, compared by Hamming distance up to ``radius``. The
    remaining bits form ``tables`` hash keys of ``key_bits`` bits each. Similar vectors are expected
    to collide in at least one hash table.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: pa.ListArray,
        key_bits: int,
        threshold: float,
        target_recall: float,
        seed: int = 0,
    ) -> "CodeBook":
        """Fit rotations on half of the sample and tune the index size on the held-out half.

        Each held-out vector gets a synthetic neighbour at a cosine similarity of ``threshold``.
        Uses the fewest hash tables that reach ``target_recall`` on those pairs, falling back to
        shorter keys if the maximum number of tables is not enough.
        """
        rng = np.random.default_rng(seed)
        dim = len(sample[0])
        padding = rng.standard_normal((max(0, MIN_SAMPLE_SIZE - len(sample)), dim))
        vectors = rng.permutation(
            _l2_normalize(np.vstack([to_scaled_matrix(sample, dim), padding]))
        )
        training, validation = np.array_split(vectors, 2)
        centre = training.mean(axis=0)

        collision_prob = (1 - math.acos(threshold) / math.pi) ** key_bits
        max_tables = math.ceil(-2 * math.log(1 - target_recall) / collision_prob)
        planes = _fit_hyperplanes(
            training - centre, SKETCH_BITS + max_tables * key_bits, rng
        )

        neighbors = _generate_synthetic_neighbors(validation, threshold, rng)
        bit_diffs = ((validation - centre) @ planes > 0) != (
            (neighbors - centre) @ planes > 0
        )
        radius = int(bit_diffs[:, :SKETCH_BITS].sum(axis=1).max())
        for num_bits in range(key_bits, 0, -1):
            key_diffs = bit_diffs[:, SKETCH_BITS:][:, : max_tables * num_bits].reshape(
                -1, max_tables, num_bits
            )
            cumulative_recall = np.logical_or.accumulate(
                ~key_diffs.any(axis=2), axis=1
            ).mean(axis=0)
            if cumulative_recall[-1] >= target_recall:
                num_tables = int(np.searchsorted(cumulative_recall, target_recall)) + 1
                return cls(
                    centre,
                    planes[:, : SKETCH_BITS + num_tables * num_bits],
                    num_tables,
                    num_bits,
                    radius,
                )
        return cls(centre, planes[:, :SKETCH_BITS], 1, 0, radius)

    def encode(self, vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's sketch and its key in each hash table."""
        bits = (
            _l2_normalize(to_scaled_matrix(vectors, len(self.centre))) - self.centre
        ) @ self.planes > 0
        sketches = np.packbits(bits[:, :SKETCH_BITS]).view(np.int64)
        keys = bits[:, SKETCH_BITS:].reshape(len(bits), self.tables, self.key_bits)
        return sketches, keys @ (1 << np.arange(self.key_bits))


def to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Zero-pad rows to ``dim`` and scale each by a power of two to avoid overflow when squaring."""
    lengths = vectors.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    col_indices = np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices]
    matrix = np.zeros((len(vectors), dim))
    matrix[row_indices, col_indices] = vectors.flatten().to_numpy(False)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def fit_itq_rotation(points: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Fit a rotation that minimises the binary quantisation error of centred points.

    Alternates between taking signs and solving the orthogonal Procrustes problem.
    """
    for _ in range(ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _fit_hyperplanes(
    centred: np.ndarray, num_planes: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit ``num_planes`` hyperplanes using PCA followed by ITQ.

    Each rotation yields one bit per principal component. Additional bits come from further
    rotations with different random initialisations.
    """
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -MAX_PRINCIPAL_COMPONENTS:
    ]
    projected = (centred @ components).astype(np.float32)
    dim = components.shape[1]
    initial_rotations = np.linalg.qr(
        rng.standard_normal((-(-num_planes // dim), dim, dim), np.float32)
    ).Q
    return np.hstack(
        [
            components @ fit_itq_rotation(projected, rotation)
            for rotation in initial_rotations
        ]
    )[:, :num_planes]


def _generate_synthetic_neighbors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given cosine similarity, in a direction in which the data vary."""
    directions = np.roll(vectors, 1, axis=0) + 1e-6 * rng.standard_normal(vectors.shape)
    directions = _l2_normalize(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
