"""Ranked lexical search, term at a time with limited accumulators (Moffat and Zobel, 1996).

The index is partitioned by document. Each *segment*, a few megabytes of text, is indexed by the
task that reads it, so no text is shuffled and even the most frequent term has one row per segment.
A search sends the posting lists of its terms to one task per segment and query batch. That task
finds each query's exact top k in the segment, and only those results are merged.

Scores are integer BM25, so they do not depend on summation order. Given N non-empty documents with
L terms in total, a term that occurs in df documents, and tf times in a document of length n,
contributes ``w * (10**9 * tf div (1000 * tf + saturation * m))`` to that document's score, where
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
``m = 100 - length_percent + (length_percent * n * N div L)``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    ln,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagetide.llm.batches import (
    coalesce_batches,
    lengths_to_offsets,
    from_byte_buffer,
    dictionary_encode_words,
    to_byte_buffer,
)
from pagetide.llm.tables import TEXT_JOIN_BROADCAST_BYTES, ascii_lower, text_or_empty
from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.operators.ranking import top_k_per_group
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.sizes import get_shuffle_partitions

# Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BATCH_QUERIES = 1024
# Each task searches up to this many segments sequentially.
SEGMENTS_PER_TASK = 16

# Each row is a term's posting list: ascending segment-local document indices (``places``) and term
# frequencies (``counts``). The empty term's row holds segment metadata: ``doc_ids`` in index order,
# with the document lengths in ``counts``.
_POSTINGS = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "documents": pa.int64(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "length": pa.int64(),
    }
)
_HITS = pa.schema({"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


class ScoredPostingList(NamedTuple):
    """A term's document indices in a segment, with its per-document scores and their maximum."""

    places: np.ndarray
    scores: np.ndarray
    bound: int


class SearchIndex:
    """A full-text inverted index on ``text``, materialized in scratch space for repeated searches.

    Every row is a document, including duplicates and rows whose integer ``doc_id`` is null. Texts
    that are null or have no terms never match and are excluded from corpus statistics. Other
    columns are ignored, and an empty index returns no results.
    """

    def __init__(self, docs: DataFrame):
        text = make_valid_utf8(text_or_empty()).alias("text")
        texts = docs.select(col("doc_id").cast("long"), text)
        snapshot = Snapshot(
            texts.mapInArrow(_build_inverted_index, from_arrow_schema(_POSTINGS)),
            documents=F.sum(when(col("term") == "", col("documents"))),
            length=F.sum("length"),
        )
        self.documents: int = snapshot.metrics["documents"] or 0
        self.length: int = snapshot.metrics["length"] or 0
        self._rows = snapshot.rows

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        saturation: int = 20,
        length_percent: int = 50,
    ) -> DataFrame:
        """Return the top ``k`` documents per integer ``item_id``: ``rank``, ``doc_id``, ``score``.

        Each distinct term in a query's full ``text`` counts once. Only positive scores are
        returned, so a null or empty query produces no rows. Ties are broken by ascending
        ``doc_id``, nulls last. Rows with the same ``item_id``, including null, are merged into one
        query. Other columns are ignored. The defaults correspond to BM25's k1 = 2 and b = 0.5.
        """
        if k < 1 or saturation < 0 or not 0 <= length_percent <= 100:
            raise ValueError(
                "k must be positive, saturation not negative, and a percent 0 to 100"
            )
        query_terms, num_batches = self._weighted_terms(queries)
        num_docs = self.documents
        total_length = max(self.length, 1)

        def search_segment(postings: pa.Table) -> pa.Table:
            postings = postings.sort_by([("df", "ascending"), ("term", "ascending")])
            # Use Python integers so these products cannot overflow, whatever the corpus size.
            doc_lengths = postings["counts"][0].values.to_numpy().astype(object)
            norms = (
                100
                - length_percent
                + length_percent * doc_lengths * num_docs // total_length
            )
            doc_ids = postings["doc_ids"][0].values
            return _search_segment(
                postings[1:], doc_ids, saturation * norms.astype(np.int64), k
            )

        num_segments = self._rows.where("term = ''").count()
        num_partitions = max(
            get_shuffle_partitions(queries.sparkSession),
            num_segments * num_batches // SEGMENTS_PER_TASK,
        )
        postings = self._lists(query_terms, "inner")
        grouped = postings.repartition(num_partitions, "segment", "batch").groupBy(
            "segment", "batch"
        )
        hits = grouped.applyInArrow(search_segment, from_arrow_schema(_HITS))

        # Merge the top k in two stages so no task receives a query's hits from every partition.
        order = [desc("score"), asc_nulls_last("doc_id")]
        salted = hits.withColumn(
            "heat", spark_partition_id() % math.isqrt(num_partitions)
        )
        partial_top_k = top_k_per_group(salted, k, ["item_id", "heat"], order)
        top_k = top_k_per_group(partial_top_k, k, ["item_id"], order)
        return top_k.select("item_id", col("place").alias("rank"), "doc_id", "score")

    def _lists(self, terms: Snapshot, how: str) -> DataFrame:
        """Look up posting lists. Terms have at most one row per segment, so none is a hot key."""
        limit = TEXT_JOIN_BROADCAST_BYTES
        return skew_aware_join(
            self._rows, terms, "term", how, hot=NO_HOT_KEYS, broadcast_bytes=limit
        )

    def _weighted_terms(self, queries: DataFrame) -> tuple[Snapshot, int]:
        """Return the IDF-weighted query terms and the number of query batches.

        There is one row per ``batch`` and indexed ``term``, with ``items``, ``df`` and ``weight``.
        Every batch also includes the empty term, which sorts first because its ``df`` is 0.
        """
        item_id = col("item_id").cast("long")
        num_batches = max(
            1, math.ceil(queries.select(item_id).distinct().count() / BATCH_QUERIES)
        )
        tokens = regexp_extract_all(ascii_lower(text_or_empty()), lit(TERM), 0)
        terms = queries.select(
            pmod(xxhash64(item_id), lit(num_batches)).alias("batch"),
            struct(item_id.alias("id")).alias("item"),
            explode(array_append(array_distinct(tokens), "")).alias("term"),
        )
        item_ids = collect_set("item")["id"].alias("items")
        with Snapshot(terms.groupBy("batch", "term").agg(item_ids)) as query_terms:
            postings = self._lists(query_terms.select("term"), "left_semi")
            doc_freq = F.sum(when(col("term") != "", col("documents")).otherwise(0))
            weight = floor(
                1000 * ln(lit(2.0 * self.documents + 2) / (2 * doc_freq + 1))
            )
            weights = postings.groupBy("term").agg(
                doc_freq.alias("df"), weight.alias("weight")
            )
            return Snapshot(query_terms.rows.join(weights, "term")), num_batches


def find_top_k_documents(
    posting_lists: Sequence[ScoredPostingList], size: int, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return indices and scores for the top ``k`` of ``size`` documents, and the accumulator count.

    Posting lists are ordered rarest first. Each adds accumulators for its unseen documents until
    the remaining lists' upper bound falls below the current ``k``-th best score. After that, lists
    are only probed for existing candidates, and those that cannot reach that score are pruned.
    """
    totals = np.zeros(size, np.int64)
    remaining_bound = sum(entry.bound for entry in posting_lists)
    threshold = list_index = 0
    while list_index < len(posting_lists) and remaining_bound >= threshold:
        doc_indices, scores, bound = posting_lists[list_index]
        totals[doc_indices] += scores
        list_index = list_index + 1
        remaining_bound = remaining_bound - bound
        threshold = _kth_largest(totals[totals >= max(threshold, 1)], k)

    candidates = np.flatnonzero(totals)
    num_accumulators = len(candidates)
    totals = totals[candidates]
    for doc_indices, scores, bound in posting_lists[list_index:]:
        keep_mask = totals + remaining_bound >= _kth_largest(totals, k)
        candidates = candidates[keep_mask]
        totals = totals[keep_mask]
        remaining_bound = remaining_bound - bound
        positions = np.minimum(
            np.searchsorted(doc_indices, candidates), len(doc_indices) - 1
        )
        totals += np.where(doc_indices[positions] == candidates, scores[positions], 0)
    top_k = np.argsort(-totals, kind="stable")[:k]
    return candidates[top_k], totals[top_k], num_accumulators


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _search_segment(
    postings: pa.Table, doc_ids: pa.Array, damping: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` hits in a segment, given posting lists sorted by ``df``."""
    lists_by_item = defaultdict(list)
    columns = (postings[name] for name in ("places", "counts", "weight", "items"))
    for doc_indices, tf, weight, item_ids in zip(*columns, strict=True):
        doc_indices, tf = (
            array.values.to_numpy().astype(np.int64) for array in (doc_indices, tf)
        )
        scores = weight.as_py() * (10**9 * tf // (1000 * tf + damping[doc_indices]))
        scored_list = ScoredPostingList(doc_indices, scores, int(scores.max()))
        for item_id in item_ids.as_py():
            lists_by_item[item_id].append(scored_list)
    hits = [_HITS.empty_table()]
    for item_id, posting_lists in lists_by_item.items():
        doc_indices, scores, _ = find_top_k_documents(posting_lists, len(doc_ids), k)
        hits.append(
            pa.table(
                [[item_id] * len(doc_indices), doc_ids.take(doc_indices), scores],
                schema=_HITS,
            )
        )
    return pa.concat_tables(hits).combine_chunks()


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_index, block in enumerate(coalesce_batches(batches)):
        yield from _build_segment(
            block, TaskContext.get().partitionId() << 32 | block_index
        )
        pa.default_memory_pool().release_unused()


def _build_segment(block: pa.Table, segment: int) -> Iterator[pa.RecordBatch]:
    """Yield a segment's metadata and posting lists. Documents are sorted by id to break ties."""
    terms, offsets = dictionary_encode_words(block["text"].chunks, _tokenize_terms)
    id_order = pc.sort_indices(block["doc_id"]).to_numpy()
    doc_lengths = np.diff(offsets)
    metadata_row = {
        "segment": segment,
        "term": "",
        "documents": np.count_nonzero(doc_lengths),
        "counts": doc_lengths[id_order],
        "doc_ids": block["doc_id"].take(id_order).to_pylist(),
        "length": len(terms),
    }
    yield pa.RecordBatch.from_pylist([metadata_row], _POSTINGS)

    term_doc_pairs = terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_pairs |= np.repeat(np.argsort(id_order).astype(np.int32), doc_lengths)
    term_doc_pairs, tf = np.unique(term_doc_pairs, return_counts=True)
    doc_freqs = np.bincount(term_doc_pairs >> 32)
    doc_indices, tf = (
        pa.ListArray.from_arrays(lengths_to_offsets(doc_freqs), values.astype(np.int32))
        for values in (term_doc_pairs, tf)
    )
    null_columns = (
        pa.nulls(len(doc_freqs), field.type) for field in list(_POSTINGS)[-2:]
    )
    columns = [
        np.full(len(doc_freqs), segment),
        terms.dictionary,
        doc_freqs,
        doc_indices,
        tf,
    ]
    yield from pa.table([*columns, *null_columns], schema=_POSTINGS).to_batches(
        max_chunksize=4096
    )


def _tokenize_terms(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Tokenize ``texts``, returning a flat array of terms and the term count per text."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_term_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    is_boundary = np.diff(is_term_byte, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_term = is_term_byte[boundaries[:-1]]
    counts = np.diff(np.searchsorted(boundaries[:-1][is_term], offsets))
    return from_byte_buffer(data, boundaries, pa.string()).filter(is_term), counts
