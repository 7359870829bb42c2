import re
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from pagetide.llm import network, queries
from pagetide.llm.network import Network
from pagetide.llm.quality import QualityClassifier
from pagetide.llm.random_indexing import pool_word_vectors, train_word_vectors
from tests.helpers import assert_rows_equal, read_records, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    records,
    add_conflicting_columns,
    words,
)

SLOTS, DIMENSIONS = 256, 16


def hash_words(text: str | None) -> list[int]:
    token_pattern = rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\x00-\x20A-Za-z0-9\x80-\xff]+"
    return [
        xxh3_64_intdigest(word)
        for word in re.findall(token_pattern, (text or "").encode())
    ]


def reference_text_vectors(texts: list[str | None]) -> np.ndarray:
    sums = np.zeros((SLOTS, DIMENSIONS))
    for text in texts:
        for left, right in pairwise(hash_words(text)):
            for word_hash, context_bits in [(left, right), (right, left >> 20)]:
                sums[word_hash >> 56, (context_bits & 1023) // 64] += 1
                sums[word_hash >> 56, (context_bits >> 10 & 1023) // 64] -= 1
    return sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1)


def reference_pooled_features(text: str | None, vectors: np.ndarray) -> list[float]:
    slots = [word_hash >> 56 for word_hash in hash_words(text)]
    embeddings = vectors[slots] if slots else np.zeros((1, DIMENSIONS))
    return [
        *embeddings.mean(axis=0),
        *embeddings.std(axis=0),
        np.log1p(len(slots)),
        np.log1p(len(set(slots))),
    ]


def labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_word_vectors_and_pooled_features_match_reference(spark):
    texts = [text for _, text in make_edge_case_rows()]
    vectors = train_word_vectors(
        documents(spark, make_edge_case_rows(), partitions=5), SLOTS, DIMENSIONS
    )
    expected = reference_text_vectors(texts)
    assert vectors == pytest.approx(expected, abs=1e-6)
    features = pool_word_vectors(pa.array([text or "" for text in texts]), vectors)
    assert features == pytest.approx(
        np.array([reference_pooled_features(text, expected) for text in texts]),
        abs=1e-3,
    )


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(network, "WEIGHT_DECAY", 0)
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((20, 3))
    targets = rng.random(20)
    model = Network(
        np.ones(3),
        np.full(3, 2.0),
        [rng.normal(size=shape) for shape in [(3, 4), 4, 4, 1]],
    )

    def compute_loss() -> float:
        probs = model.probabilities(inputs)
        return -np.mean(targets * np.log(probs) + (1 - targets) * np.log(1 - probs))

    for weights, gradients in zip(
        model.weights, model.gradients(inputs, targets), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_network_learns_xor_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    inputs = rng.standard_normal((9000, 2))
    true_labels = inputs.prod(axis=1) > 0
    targets = (true_labels ^ (rng.random(len(true_labels)) < 0.1)).astype(float)
    model = Network.fit(inputs[:3000], targets[:3000], hidden=16)
    assert np.mean((model.probabilities(inputs) > 0.5) == true_labels) > 0.93

    overconfident = replace(
        model, weights=[*model.weights[:2], *(5 * w for w in model.weights[2:])]
    )
    baseline, recalibrated = (
        net.calibrated(inputs[3000:], targets[3000:]) for net in (model, overconfident)
    )
    assert recalibrated.temperature == pytest.approx(5 * baseline.temperature, rel=0.05)
    probs = recalibrated.probabilities(inputs)
    assert targets[probs > 0.7].mean() == pytest.approx(
        probs[probs > 0.7].mean(), abs=0.05
    )


def test_classifier_separates_junk_from_prose_with_edge_case_rows_and_labels(spark):
    # The low-quality text is synthetic.
    def make_text(seed: int) -> str:
        return (
            " ".join(words(40, seed, 300))
            if seed % 2
            else "$$$ ".join(words(40, seed, 300))
        )

    valid_labels = [(doc_id, doc_id % 2) for doc_id in range(100, 160)]
    edge_case_labels = [
        (None, 1),
        (3, None),
        (999, 0),
        valid_labels[0],
        valid_labels[0],
    ]
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            *((doc_id, make_text(doc_id)) for doc_id in range(100, 200)),
        ],
    )
    model = QualityClassifier.fit(
        docs, labels(spark, valid_labels + edge_case_labels), sample_rows=50
    )

    scored_rows = collect_rows(model.score(docs))
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == docs.count() and scores[0] == pytest.approx(scores[1])
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored_rows
    )
    filtered_df = model.keep(docs.filter("doc_id >= 160"))
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id"), zip(range(161, 200, 2)))
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "a b"), (2, None)], 0.75)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, rows, score):
    model = QualityClassifier.fit(
        documents(spark, rows), labels(spark, [(1, 1), (2, 1)])
    )
    assert_rows_equal(
        model.score(documents(spark, [(7, "any text")])), [(7, score, int(score > 0.7))]
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_records(large_dir, "labels")
    }
    scored_rows = records(queries.document_quality(spark, large_dir))
    assert len(scored_rows) == len(read_records(large_dir, "documents"))
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    actual = np.array([true_labels[row["doc_id"]] for row in held_out_rows])
    scores, predicted = (
        np.array([row[name] for row in held_out_rows])
        for name in ("score", "predicted")
    )
    assert len(held_out_rows) > 900 and np.mean(predicted == actual) >= 0.97
    assert scores[predicted == 1].mean() == pytest.approx(
        actual[predicted == 1].mean(), abs=0.03
    )
