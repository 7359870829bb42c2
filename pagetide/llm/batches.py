"""Helpers for processing Arrow batches of text in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Spark sizes batches by row count, but a single row here can hold a very large document.
BATCH_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
# Bytes of text that share one word dictionary, and the number of words per token id gather.
BLOCK_BYTES = 20 << 20
GATHERED_WORDS = 1 << 19

Encoder = Callable[[pa.StringArray], pa.ListArray]
# Returns the flattened words of all texts and the word count of each text.
WordSplitter = Callable[[pa.Array], tuple[pa.StringArray, np.ndarray]]


def configure_batch_sizes(spark: SparkSession) -> None:
    """Set batch size defaults suited to long texts, without overriding existing session settings.

    The settings affect all later queries in the session, so operators leave this to the caller.
    """
    for key, value in BATCH_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and their offsets, including both endpoints."""
    _, offsets_buffer, data = (values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def gather_and_concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def encode_by_word(
    batches: Iterable[pa.RecordBatch], encode_words: Encoder
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Tokenise ``text`` and yield ``doc_id`` values with their token ids, in chunks of documents.

    Texts are coalesced into blocks and split into words, and ``encode_words`` encodes each distinct
    word once per block. Words include their leading whitespace.
    """
    for block in coalesce_batches(batches):
        yield from _encode_block(block, encode_words)
        # Workers are reused across tasks, and Arrow's pool would retain the memory until they exit.
        pa.default_memory_pool().release_unused()


def _encode_block(
    block: pa.Table, encode_words: Encoder
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    words, offsets = dictionary_encode_words(block["text"].chunks, _split_words)
    token_ids = encode_words(words.dictionary)
    doc_ids = block["doc_id"].combine_chunks()
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // GATHERED_WORDS, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(doc_ids)]):
        indices = words.indices[offsets[start] : offsets[end]]
        chunk_offsets = offsets[start : end + 1] - offsets[start]
        yield doc_ids[start:end], gather_and_concat_lists(
            token_ids, indices, chunk_offsets
        )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately ``BLOCK_BYTES`` each."""
    buffered_batches, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def dictionary_encode_words(
    texts: list[pa.Array], cut: WordSplitter
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts with ``cut``; return the dictionary-encoded words in order and text offsets."""
    words, counts = zip(*map(cut, texts), strict=True)
    encoded = pa.chunked_array(words).dictionary_encode()
    indices = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())
    dictionary = (
        encoded.chunks[-1].dictionary if encoded.chunks else pa.array([], pa.string())
    )
    words = pa.DictionaryArray.from_arrays(
        indices.combine_chunks(), dictionary, safe=False
    )
    return words, lengths_to_offsets(np.concatenate(counts))


def _split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words and return the words with the word count of each text.

    Splits only at boundaries shared by common BPE pre-tokenisation patterns: where ASCII whitespace
    follows a non-whitespace character, and where a comma or full stop follows an ASCII letter.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_punct[1:] & is_letter[:-1]
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    for byte in (0xC2, 0x9A, 0x80, 0x81):
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets, pa.string()), np.diff(
        np.searchsorted(word_offsets, offsets)
    )
