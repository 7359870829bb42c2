import math

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm import embedding_dedup, queries
from pagetide.llm.binary_codes import CodeBook, fit_itq_rotation
from pagetide.llm.embedding_dedup import cluster_near_duplicate_vectors
from tests.helpers import assert_rows_equal, read_records, collect_rows
from tests.llm.corpus import compute_component_ids, add_conflicting_columns


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = compute_component_ids(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return sorted(
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in degrees
    )


@pytest.mark.parametrize(("width", "bias"), [(64, 0.0), (136, 0.8)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, bias):
    rng = np.random.default_rng(0)
    bases = l2_normalize(rng.standard_normal((3000, width)) + bias)
    orthogonal = rng.standard_normal(bases.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    )
    cosines = rng.uniform(0.92, 0.94, (len(bases), 1))
    vectors = np.vstack(
        [bases, 7 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    rows = [(n, vector.tolist(), n % 3) for n, vector in enumerate(vectors)]

    result = cluster_near_duplicate_vectors(table(spark, rows), sample_rows=2048)
    actual = np.array([row[1] for row in sorted(collect_rows(result))])
    expected = np.array([row[1] for row in brute_force_dedup(rows)])
    assert (actual <= expected).all()
    assert expected.sum() > 2500 and actual.sum() / expected.sum() >= 0.97


def test_each_vector_length_gets_codebook_covering_all_dimensions(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BOOK_BYTES", 300_000)
    rng, row_sets = np.random.default_rng(5), []
    for width, num_pairs in [(16, 1250), (256, 300)]:
        bases = l2_normalize(rng.standard_normal((num_pairs, width)))
        orthogonal = np.zeros((num_pairs, width))
        orthogonal[:, :16] = rng.standard_normal((num_pairs, 16))
        orthogonal = l2_normalize(
            orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
        )
        vectors = np.vstack([bases, 0.94 * bases + math.sqrt(1 - 0.94**2) * orthogonal])
        row_sets.append(
            [
                (10_000 * width + n, vector.tolist(), 0)
                for n, vector in enumerate(vectors)
            ]
        )
    degrees = {
        row[0]: row[1]
        for row in collect_rows(
            cluster_near_duplicate_vectors(table(spark, sum(row_sets, [])))
        )
    }
    for rows in row_sets:
        actual, expected = np.array(
            [(degrees[row[0]], row[1]) for row in brute_force_dedup(rows)]
        ).T
        assert (actual <= expected).all() and actual.sum() / expected.sum() >= 0.97


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [24.0, 7.0], 0), (3, [24.0, -7.000001], 0)]
    actual = cluster_near_duplicate_vectors(
        table(spark, rows), threshold=24 / 25, recall=0.9999
    )
    assert_rows_equal(actual, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_dense_cluster_neighbor_counts_are_exact_across_tiles(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 64)
    rng = np.random.default_rng(1)
    noise_scale = rng.uniform(0.02, 0.16, (400, 1))
    cluster = rng.standard_normal(64) + noise_scale * rng.standard_normal((400, 64))
    angles = np.arange(12)[:, None] * 0.22
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    unrelated = rng.standard_normal((300, 64))
    vectors = np.vstack([cluster, cluster[:5].repeat(30, axis=0), chain, unrelated])
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    assert_rows_equal(
        cluster_near_duplicate_vectors(table(spark, rows)), brute_force_dedup(rows)
    )


def test_tight_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rerank_counts = []
    original_rerank = embedding_dedup._reranked

    def spy_rerank(tiles, *args):
        rerank_counts.append(tiles.count())
        return original_rerank(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "_reranked", spy_rerank)
    rng = np.random.default_rng(4)
    cluster = rng.standard_normal(64) + 0.05 * rng.standard_normal((2000, 64))
    vectors = np.vstack([cluster, rng.standard_normal((4000, 64))])
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    expected = [
        (n, 1999, 0, n == 0) if n < 2000 else (n, 0, n, True) for n in range(len(rows))
    ]
    assert_rows_equal(cluster_near_duplicate_vectors(table(spark, rows)), expected)
    assert rerank_counts[0] < 3 * len(cluster)


def test_invalid_or_incomparable_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([3.0, 4.0], label) for label in (None, None, 2)
    ]
    rows = [(10 + n, *row) for n, row in enumerate([*singletons, ([3.0, 4.0, 0.0], 1)])]
    duplicate_rows = [
        (3, [3.0, 4.0], 1),
        (3, [3.0, 4.0], 1),
        (2, [3e200, 4e200], 1),
        (None, [3.0, 4.0], 1),
    ]
    expected = [
        (3, 2, 2, False),
        (3, 2, 2, False),
        (2, 2, 2, True),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert_rows_equal(
        cluster_near_duplicate_vectors(table(spark, rows + duplicate_rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicate_vectors(table(spark, [])).collect() == []


def test_itq_rotation_reduces_quantization_error():
    points = np.random.default_rng(2).standard_normal((500, 16)) * np.linspace(
        0.1, 2, 16
    )
    rotation = fit_itq_rotation(points, np.eye(16))
    error_before, error_after = (
        np.square(np.sign(x) - x).sum() for x in (points, points @ rotation)
    )
    assert error_after < 0.8 * error_before and np.allclose(
        rotation @ rotation.T, np.eye(16)
    )


def test_bits_are_balanced_on_skewed_data():
    vectors = (
        np.random.default_rng(3).standard_normal((4096, 32)) * np.linspace(0.2, 1, 32)
        + 1
    )
    sample = pa.array(vectors.tolist())
    sketches, _ = CodeBook.fit(sample, 12, 0.93, 0.99).encode(sample)
    bit_means = (
        np.unpackbits(sketches.view(np.uint8)).reshape(len(vectors), -1).mean(axis=0)
    )
    assert np.abs(bit_means - 0.5).max() < 0.08


def test_sample_query_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_records(sample_dir, "embeddings")]
    assert_rows_equal(
        queries.near_vector_groups(spark, sample_dir), brute_force_dedup(rows)
    )
