"""A quality classifier that feeds pooled random-indexing word vectors to a small calibrated network.

The word vectors are trained unsupervised on all documents. The network is trained on a bounded
sample of the labeled ones. Both have a fixed size, so scoring is a single pass with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from pagetide.llm.network import Network
from pagetide.llm.random_indexing import (
    NUM_DIMENSIONS,
    NUM_HASH_BUCKETS,
    pool_word_vectors,
    train_word_vectors,
)
from pagetide.llm.tables import TEXT_JOIN_BROADCAST_BYTES, text_or_empty
from pagetide.operators.joins import skew_aware_join
from pagetide.runtime.scratch import Snapshot

# One in this many sampled texts is held out from training to calibrate the temperature.
CALIBRATION_FOLDS = 5


class QualityClassifier:
    """Scores texts by the probability that a reviewer would label them as high quality."""

    def __init__(self, vectors: Broadcast, network: Network):
        self.vectors = vectors
        self.network = network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_rows: int = 20_000,
        num_buckets: int = NUM_HASH_BUCKETS,
        dimensions: int = NUM_DIMENSIONS,
        hidden: int = 32,
    ) -> "QualityClassifier":
        """Train on ``docs`` and the binary ``label_col`` of ``labels``, joined on ``doc_id``.

        At most ``sample_rows`` labeled documents are sampled by hash, and each is used in full. The
        word vectors take ``4 * num_buckets * dimensions`` bytes. Null labels and labels with a null
        or unmatched id are ignored. A duplicate id counts once, with the mean of its labels. With
        fewer than two classes, every text is scored with the smoothed positive rate.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(
            train_word_vectors(docs, num_buckets, dimensions)
        )

        @arrow_udf("binary")
        def extract_features(texts: pa.Array) -> pa.Array:
            pooled_vectors = pool_word_vectors(texts, vectors.value).astype(np.float32)
            return pa.array([row.tobytes() for row in pooled_vectors], pa.binary())

        targets_df = labels.groupBy("doc_id").agg(
            avg(col(label_col).cast("double")).alias("target")
        )
        matched_df = targets_df.dropna().join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        with Snapshot(
            matched_df.orderBy(xxhash64("doc_id")).limit(sample_rows)
        ) as sampled_df:
            texts_df = docs.select("doc_id", _text_as_binary())
            broadcast_threshold = TEXT_JOIN_BROADCAST_BYTES
            sample = (
                skew_aware_join(
                    texts_df,
                    sampled_df,
                    "doc_id",
                    "inner",
                    broadcast_bytes=broadcast_threshold,
                )
                .select("doc_id", "target", extract_features("text").alias("features"))
                .groupBy("doc_id", "target")
                .agg(F.min("features").alias("features"))
                # Split by feature hash so duplicate texts cannot leak between training and calibration.
                .withColumn(
                    "calibrates", pmod(F.hash("features"), lit(CALIBRATION_FOLDS)) == 0
                )
                .toArrow()
                .sort_by("doc_id")
            )
        inputs = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
        inputs = inputs.reshape(len(sample), 2 * dimensions + 2)
        targets, calibration_mask = (
            sample[name].to_numpy() for name in ("target", "calibrates")
        )
        if len(set(targets[~calibration_mask])) < len(set(targets)):
            calibration_mask = np.zeros(len(targets), bool)
        network = Network.fit(
            inputs[~calibration_mask], targets[~calibration_mask], hidden
        )
        return cls(
            vectors,
            network.calibrated(inputs[calibration_mask], targets[calibration_mask]),
        )

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

        The score depends only on the full ``text``, so identical texts get identical scores, and
        duplicate rows and null ids are scored normally. Null text is scored as empty text, with no
        words to pool. Other columns are dropped, and empty input returns no rows.
        """
        scored_df = docs.select("doc_id", self._score().alias("score"))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to the rows for which :meth:`score` predicts 1, preserving all columns."""
        return docs.filter(self._score() >= threshold)

    def _score(self) -> Column:
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            )

        return score(_text_as_binary())


def _text_as_binary() -> Column:
    return text_or_empty().cast("binary").alias("text")
