"""Per-document word shingle sets, sorted by ascending document frequency.

There is one shingle per word, which is too many to explode into rows. Instead, documents are
hash-partitioned into blocks. Each block sends its shingle counts to the owning buckets, packed
into one request row per bucket, and receives the global frequencies in the same order. This
pre-aggregation avoids skew: a bucket receives even a very common shingle only once per block.

With more than ``FAN_OUT`` blocks, there would be nearly as many request rows as shingles, so the
counts are aggregated over multiple hops. Each block sends to a few relays, each covering a range
of buckets. A relay sums the counts it receives and forwards them in the same way.

Shingles are represented by 64-bit hashes and counted by bucket ID plus 32 more bits. Occasional
counter collisions overestimate a frequency, which affects the sort order but not the results.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod
from pyspark.sql.types import ArrayType
from xxhash import xxh3_64_intdigest

from pagetide.llm.batches import lengths_to_offsets, from_byte_buffer, to_byte_buffer
from pagetide.llm.tables import text_or_empty
from pagetide.runtime.sizes import get_shuffle_partitions
from pagetide.schemas import LONG, with_columns

BLOCK_BYTES = 6 << 20
# Maximum number of blocks or buckets that a task processes sequentially.
BLOCKS_PER_TASK = 64
# Maximum number of request rows emitted per block or relay.
FAN_OUT = 1024
ROW_BYTES = 16
PARITY_WORDS = 16
# Frequencies are quantized to one-byte levels on a log scale with this many steps per doubling.
# Level 0 represents a count of one.
STEPS_PER_DOUBLING = 6

_QUESTIONS = "bucket int, asker int, keys binary, levels binary"
_ANSWERS = "bucket int, asker int, levels binary"


def estimate_block_count(docs: DataFrame) -> int:
    """Estimate the number of blocks (and buckets) that keeps each small for ``docs`` or any subset."""
    text_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 0
    )
    return max(
        math.ceil(text_bytes / BLOCK_BYTES), get_shuffle_partitions(docs.sparkSession)
    )


def ordered_sets(
    docs: DataFrame, count: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build a frequency-ordered shingle set for each ``doc_id``, for use in prefix filtering.

    ``size`` is the set size, and ``private`` counts the shingles unique to the document. These
    sort first and cannot match, so ``shared`` lists only the remaining ones. ``prefix`` holds the
    shared shingles among the first ``size * (1 - threshold) + 1`` of the set, and ``parity`` is a
    signature of all shared shingles (see :func:`compute_parity_bits`). All three arrays are empty
    in the common case where the private shingles alone rule out any match.

    ``count`` is the number of blocks from :func:`estimate_block_count`. IDs must be unique.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))

    num_hops = max(1, math.ceil(math.log(count, FAN_OUT)))
    fan_out = math.ceil(count ** (1 / num_hops))
    count = fan_out**num_hops

    def request_counts(block: pa.Table) -> pa.Table:
        _, shingles, _ = _build_shingle_sets(block, shingle_words)
        counter_ids, counts = np.unique(
            _compute_counter_ids(shingles, count), return_counts=True
        )
        return build_count_requests(
            block["block"][0].as_py(),
            counter_ids,
            _quantize_counts(counts),
            count // fan_out,
        )

    def sort_block_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, shingles, offsets = _build_shingle_sets(block, shingle_words)
        _, inverse = np.unique(
            _compute_counter_ids(shingles, count), return_inverse=True
        )
        levels, _ = to_byte_buffer(
            responses.sort_by("bucket")["levels"].combine_chunks()
        )
        columns = _sort_shingles_by_frequency(
            shingles, levels[inverse], offsets, threshold
        )
        return pa.table({"doc_id": doc_ids} | columns)

    num_partitions = max(
        math.ceil(count / BLOCKS_PER_TASK), get_shuffle_partitions(docs.sparkSession)
    )

    # Packed rows are few but expensive to process, so partition by ID and never coalesce them.
    def group_by_id(df: DataFrame, id_col: str):
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    def resolve_requests(requests_df: DataFrame, span: int) -> DataFrame:
        """Return the responses to count requests whose receivers each cover ``span`` buckets."""

        def build_responses(requests: pa.Table) -> pa.Table:
            _, levels, inverse = _aggregate_count_requests(requests, span)
            return _build_count_responses(requests, levels[inverse])

        def forward_requests(requests: pa.Table) -> pa.Table:
            return build_count_requests(
                requests["bucket"][0].as_py(),
                *_aggregate_count_requests(requests, span)[:2],
                span // fan_out,
            )

        def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            levels, _ = to_byte_buffer(
                responses.sort_by("bucket")["levels"].combine_chunks()
            )
            return _build_count_responses(
                requests, levels[_aggregate_count_requests(requests, span)[2]]
            )

        grouped_requests = group_by_id(requests_df, "bucket")
        if span == 1:
            return grouped_requests.applyInArrow(build_responses, _ANSWERS)
        next_hop_df = resolve_requests(
            grouped_requests.applyInArrow(forward_requests, _QUESTIONS), span // fan_out
        )
        return grouped_requests.cogroup(group_by_id(next_hop_df, "asker")).applyInArrow(
            forward_responses, _ANSWERS
        )

    blocks_df = texts_df.withColumn("block", pmod(F.hash("doc_id"), lit(count)))
    responses_df = resolve_requests(
        group_by_id(blocks_df, "block").applyInArrow(request_counts, _QUESTIONS),
        count // fan_out,
    )
    long_array = ArrayType(LONG)
    schema = with_columns(
        texts_df.schema[:1],
        size=LONG,
        private=LONG,
        shared=long_array,
        prefix=long_array,
        parity=long_array,
    )
    return (
        group_by_id(blocks_df, "block")
        .cogroup(group_by_id(responses_df, "asker"))
        .applyInArrow(sort_block_shingles, schema)
    )


def build_count_requests(
    asker: int, counter_ids: np.ndarray, levels: np.ndarray, span: int
) -> pa.Table:
    """Pack sorted counter IDs into one request row per range of ``span`` buckets.

    Requesters are assigned round-robin, by ``asker`` ID, to a range's relays. The relays reuse the
    bucket IDs of that range.
    """
    range_ids, starts = np.unique((counter_ids >> 32) // span, return_index=True)
    keys = counter_ids.astype(_key_dtype(span))
    offsets = np.append(starts, len(counter_ids))
    return pa.table(
        {
            "bucket": (range_ids * span + asker % span).astype(np.int32),
            "asker": np.full(len(range_ids), asker, np.int32),
            "keys": from_byte_buffer(keys, keys.itemsize * offsets, pa.binary()),
            "levels": from_byte_buffer(levels, offsets, pa.binary()),
        }
    )


def compute_shingle_hashes(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces a single shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    hashes = hashes[indices[is_word]]
    doc_indices = tokens.value_parent_indices().to_numpy()[is_word]
    counts = np.bincount(doc_indices, minlength=len(texts))
    remaining_words = np.cumsum(counts)[doc_indices] - np.arange(len(doc_indices))

    shingles = _mix_hash(hashes)
    for shift in range(1, shingle_words):
        shingles = _mix_hash(
            shingles + np.roll(hashes, -shift) * (remaining_words > shift)
        )
    is_start = remaining_words >= np.minimum(counts, shingle_words)[doc_indices]
    shingles = shingles[is_start]
    doc_indices = doc_indices[is_start]

    for start, end in pairwise(lengths_to_offsets(np.bincount(doc_indices)).tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(doc_indices), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_first], lengths_to_offsets(
        np.bincount(doc_indices[is_first], minlength=len(texts))
    )


def compute_parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bin shingles by hash and return a bitmap with a bit set for each bin with an odd count."""
    num_bins = 64 * PARITY_WORDS
    counts = np.bincount((shingles % num_bins).astype(np.int64), minlength=num_bins)
    return np.packbits(counts & 1).view(np.uint64)


def _aggregate_count_requests(
    requests: pa.Table, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct counter IDs, their quantized total counts, and each key's inverse index."""
    keys, levels = (
        to_byte_buffer(requests[name].combine_chunks())[0]
        for name in ("keys", "levels")
    )
    counter_ids, inverse = np.unique(keys.view(_key_dtype(span)), return_inverse=True)
    return (
        counter_ids,
        _quantize_counts(np.bincount(inverse, np.exp2(levels / STEPS_PER_DOUBLING))),
        inverse,
    )


def _build_count_responses(requests: pa.Table, levels: np.ndarray) -> pa.Table:
    packed_levels = from_byte_buffer(
        levels, to_byte_buffer(requests["levels"].combine_chunks())[1], pa.binary()
    )
    return requests.select(["bucket", "asker"]).append_column("levels", packed_levels)


def _key_dtype(span: int) -> type:
    """Return the key dtype; a single bucket needs only the low 32 bits of a counter ID."""
    return np.uint64 if span > 1 else np.uint32


def _build_shingle_sets(
    block: pa.Table, shingle_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return block["doc_id"], *compute_shingle_hashes(
        block["text"].combine_chunks(), shingle_words
    )


def _sort_shingles_by_frequency(
    shingles: np.ndarray, levels: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> dict:
    sizes = np.diff(offsets).astype(np.int64)
    private_counts = np.diff(lengths_to_offsets(levels == 0)[offsets]).astype(np.int64)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(sizes - min_overlap + 1, sizes) - private_counts

    columns = {
        name: [shingles[:0]] * len(sizes) for name in ("shared", "prefix", "parity")
    }
    for i in np.flatnonzero(prefix_lengths > 0):
        doc_slice = slice(offsets[i], offsets[i + 1])
        shared = shingles[doc_slice][np.argsort(levels[doc_slice], kind="stable")][
            private_counts[i] :
        ]
        columns["shared"][i] = shared
        columns["prefix"][i] = shared[: prefix_lengths[i]]
        columns["parity"][i] = compute_parity_bits(shared)

    def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
        values = np.concatenate([shingles[:0], *arrays]).view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(array) for array in arrays]), values
        )

    return {"size": sizes, "private": private_counts} | {
        name: to_list_array(columns[name]) for name in columns
    }


def _compute_counter_ids(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Pack the bucket ID into the high 32 bits and the bucket-local key into the low 32 bits."""
    return ((shingles >> 32) * buckets >> 32) << 32 | shingles & 0xFFFFFFFF


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(np.log2(counts) * STEPS_PER_DOUBLING), 255).astype(
        np.uint8
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer; the multiplier is 2**64 divided by the golden ratio."""
    values = (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29
