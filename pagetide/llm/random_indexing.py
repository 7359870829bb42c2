"""Word embeddings using random indexing (Kanerva et al., 2000), with document-level pooling.

Each word has two sparse *index vectors* with +1 and -1 entries derived from its hash: one for left
context and one for right context. A word's embedding is the sum of its neighbours' index vectors
across the corpus. Integer sums can be merged in any order, so training takes a single pass and is
deterministic.

Words are hashed into a fixed number of buckets. There is no vocabulary cutoff and the model size
is independent of the corpus, at the cost of rare words sharing vectors through hash collisions.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh3_64_intdigest

from pagetide.llm.batches import from_byte_buffer, to_byte_buffer
from pagetide.llm.tables import text_or_empty
from pagetide.runtime.sizes import get_shuffle_partitions

NUM_HASH_BUCKETS = 1 << 16
NUM_DIMENSIONS = 48
# Non-zero entries per index vector; half are +1 and half are -1.
NUM_NONZERO_ENTRIES = 2
# Partial sums are shuffled in this many slices, compressed because most per-task sums are small.
NUM_SLICES = 64
# Maximum number of words per chunk when accumulating context vectors.
STEP = 1 << 20

# Byte class lookup table: 0 = whitespace, 1 = letter, 2 = digit, 3 = symbol.
_BYTE_CLASSES = np.full(256, 3, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = 0
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _BYTE_CLASSES[ord("a") : ord("z") + 1] = (
    _BYTE_CLASSES[0x80:]
) = 1
_BYTE_CLASSES[ord("0") : ord("9") + 1] = 2


def train_word_vectors(
    docs: DataFrame, num_buckets: int = NUM_HASH_BUCKETS, num_dims: int = NUM_DIMENSIONS
) -> np.ndarray:
    """Train a unit vector per hash bucket on the full ``text`` column; empty buckets stay zero."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_buckets, num_dims), np.int64)
        for batch in batches:
            accumulate_context_vectors(sums, *hash_words(batch["text"]))
        slices = [
            _compress_sums(part) for part in np.array_split(sums.ravel(), NUM_SLICES)
        ]
        yield pa.record_batch({"slice": np.arange(NUM_SLICES), "sums": slices})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            slice_id = batch["slice"][:1]
            total += sum(_decompress_sums(part.as_py()) for part in batch["sums"])
        yield pa.record_batch({"slice": slice_id, "sums": [_compress_sums(total)]})

    schema = "slice long, sums binary"
    partial_df = docs.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    # Use a salted two-stage aggregation so no single task merges every partial sum for a slice.
    salt = spark_partition_id() % math.isqrt(get_shuffle_partitions(docs.sparkSession))
    merged_df = (
        partial_df.withColumn("heat", salt)
        .groupBy("slice", "heat")
        .applyInArrow(merge_sums, schema)
    )
    vectors = np.zeros(num_buckets * num_dims, np.float32)
    for slice_id, sums in (
        merged_df.groupBy("slice").applyInArrow(merge_sums, schema).collect()
    ):
        np.array_split(vectors, NUM_SLICES)[slice_id][:] = _decompress_sums(sums)
    vectors = vectors.reshape(num_buckets, num_dims)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of word hashes with per-text offsets.

    A word is a run of letters, digits or symbols. Case and punctuation are preserved because they
    are strong text quality signals. All non-ASCII characters are treated as letters.
    """
    data, offsets = to_byte_buffer(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] > 0
    words = (
        from_byte_buffer(data, boundaries, pa.binary())
        .filter(is_word)
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(
        boundaries[:-1][is_word], offsets
    )


def accumulate_context_vectors(
    sums: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> None:
    """Add the index vectors of adjacent words in the same text to each word's row of ``sums``."""
    num_buckets, num_dims = sums.shape
    has_left = np.ones(len(hashes) + 1, bool)
    has_left[offsets] = False
    for start in range(0, len(hashes), STEP):
        indices = start + np.flatnonzero(has_left[start : start + STEP])
        left, right = hashes[indices - 1], hashes[indices]
        for direction, (word, neighbour) in enumerate([(left, right), (right, left)]):
            row_offsets = hash_to_bucket(word, num_buckets) * num_dims
            for entry in range(NUM_NONZERO_ENTRIES):
                columns = index_vector_position(
                    neighbour, direction * NUM_NONZERO_ENTRIES + entry, num_dims
                )
                np.add.at(sums.ravel(), row_offsets + columns, (-1) ** entry)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 40) * num_buckets >> 24).view(np.int64)


def index_vector_position(hashes: np.ndarray, entry: int, num_dims: int) -> np.ndarray:
    """Return the position of a non-zero index vector entry, using ten hash bits per entry."""
    return ((hashes >> 10 * entry & 1023) * num_dims >> 10).view(np.int64)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, plus two size features.

    The size features are ``log1p`` of the word count and of the distinct bucket count. A text
    with no words produces a zero vector.
    """
    hashes, offsets = hash_words(texts)
    num_buckets, num_dims = vectors.shape
    word_counts = np.diff(offsets)
    pair_keys = np.repeat(
        np.arange(len(texts)) * num_buckets, word_counts
    ) + hash_to_bucket(hashes, num_buckets)
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    doc_indices, bucket_ids = np.divmod(pair_keys, num_buckets)
    weights = (counts / word_counts[doc_indices]).astype(np.float32)
    starts = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    means, mean_squares = np.zeros((2, len(texts), num_dims), np.float32)
    for i, (start, end) in enumerate(pairwise(starts.tolist())):
        doc_vectors = vectors.take(bucket_ids[start:end], axis=0)
        means[i], mean_squares[i] = weights[start:end] @ doc_vectors, weights[
            start:end
        ] @ (doc_vectors * doc_vectors)
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    return np.column_stack(
        [means, stddevs, np.log1p(word_counts), np.log1p(np.diff(starts))]
    )


def _compress_sums(sums: np.ndarray) -> bytes:
    return sums.nbytes.to_bytes(8) + pa.compress(sums.tobytes(), "zstd", asbytes=True)


def _decompress_sums(payload: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), np.int64
    )
