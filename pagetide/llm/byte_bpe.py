"""Byte-level BPE tokenization that produces the same token ids as ``tiktoken``.

Each task deduplicates the words in a block of the corpus and encodes them as one batch. An
inverted index maps each token pair to its positions. Merges are applied through the index in rank
order, and each merge updates only the adjacent pairs. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import ArrayType

from pagetide.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    encode_by_word,
    gather_and_concat_lists,
    to_byte_buffer,
)
from pagetide.llm.tables import text_or_empty
from pagetide.schemas import BINARY, INT, with_columns

# Pre-tokenization regex used with the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_RANK = np.iinfo(np.int32).max
# Base chunk size for indexing positions and splitting words.
STEP = 1 << 16

# Computed once. Unlike a cached function, a plain dict can be serialized with the tasks.
_DISPUTED: dict[str, str] = {}


class Vocabulary:
    """BPE tokens indexed by rank (also the token id), with the merge rank of each token pair."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_rank) + 1
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.size)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, merged = np.array(
            [*merges, (np.iinfo(np.int64).max, NO_RANK)]
        ).T.copy()
        self._merged = merged.astype(np.int32)
        if not _DISPUTED:
            _DISPUTED.update(
                {kind: find_unicode_category_mismatches(kind) for kind in "LN"}
            )
        self._disputed = {kind: ranges for kind, ranges in _DISPUTED.items() if ranges}

    @classmethod
    def read(cls, path: Path | str) -> "Vocabulary":
        """Load a ``.tiktoken`` file containing one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def split(self, words: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize each word, using tiktoken's Unicode letter and number categories."""
        pattern = SPLIT_PATTERN
        for kind, ranges in self._disputed.items():
            # The corrected character class is slower and rarely needed, so apply it on demand.
            if pc.any(pc.match_substring_regex(words, f"[{ranges}]")).as_py():
                pattern = pattern.replace(
                    rf"\p{{{kind}}}", rf"[\p{{{kind}}}~~[{ranges}]]"
                )
        matches = map(
            regex.compile(pattern, regex.VERSION1).findall, words.to_numpy(False)
        )
        return pa.array(matches, pa.list_(pa.binary()))

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_RANK)


def find_unicode_category_mismatches(kind: str) -> str:
    """Return the character ranges where ``regex`` and ``tiktoken`` disagree on a Unicode category.

    The libraries use different Unicode versions. The probe relies on tiktoken dropping any
    characters that its pattern does not match.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    category = rf"\p{{{kind}}}"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        kind, pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = probe.decode(probe.encode_ordinary(all_chars))
    regex_chars = regex.findall(category, all_chars)
    mismatches = enumerate(sorted(set(tiktoken_chars) ^ set(regex_chars)))
    runs = (
        list(run) for _, run in groupby(mismatches, lambda pair: ord(pair[1]) - pair[0])
    )
    return "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full ``text``, without special tokens.

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Merges of equal
    rank are applied left to right. Duplicate rows and rows with null ids are encoded as usual.
    Other columns are dropped, and empty input produces empty output.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encode_by_word(
            batches, lambda words: encode_words(words, vocabulary)
        ):
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids})

    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        encode_blocks, with_columns(texts.schema[:1], ids=ArrayType(INT))
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the bytes decoded from ``ids``.

    Null lists and null elements produce no bytes. An out-of-vocabulary id fails the job.
    """
    tokens = vocabulary.tokens

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, token_offsets = to_byte_buffer(tokens.take(batch["ids"].flatten()))
            offsets = token_offsets[
                lengths_to_offsets(batch["ids"].value_lengths().fill_null(0))
            ]
            yield batch.append_column(
                "decoded", from_byte_buffer(data, offsets, pa.binary())
            )

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(
        decode_batches, with_columns(encoded.schema, decoded=BINARY)
    )


def encode_words(words: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word. Pre-tokens already in the vocabulary skip merging."""
    chunks = [
        vocabulary.split(words[start : start + STEP])
        for start in range(0, len(words), STEP)
    ]
    pretokens = pa.chunked_array(chunks, pa.list_(pa.binary())).combine_chunks()
    dict_encoded = pretokens.flatten().dictionary_encode()
    ids = BpeMerger(dict_encoded.dictionary, vocabulary).run()
    return gather_and_concat_lists(
        ids, dict_encoded.indices, pretokens.offsets.to_numpy()
    )


class BpeMerger:
    """Applies BPE merges to linked lists of tokens, using an index from merge rank to positions.

    Pairs that merge into the same token share an index entry. The position after the last byte is
    a boundary sentinel shared by all words, and its token never merges.
    """

    def __init__(self, words: pa.BinaryArray, vocabulary: Vocabulary):
        data, self._bounds = to_byte_buffer(words)
        self._vocabulary = vocabulary
        self._outside = sentinel = len(data)
        word_starts = self._bounds[:-1]
        lengths = np.diff(self._bounds)
        self._word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        self._token = np.append(vocabulary.byte_ids[data], np.int32(vocabulary.size))
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before[word_starts] = self._after[self._bounds[1:] - 1] = sentinel
        self._rank = np.full(sentinel + 1, NO_RANK, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []

        whole_word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        self._is_live = np.repeat(whole_word_ids < 0, lengths)
        for start in range(0, sentinel, 8 * STEP):
            live_positions = np.flatnonzero(self._is_live[start : start + 8 * STEP])
            self._post((live_positions + start).astype(np.int32))
        self._token[word_starts[whole_word_ids >= 0]] = whole_word_ids[
            whole_word_ids >= 0
        ]
        self._is_live[word_starts] = True

    def run(self) -> pa.ListArray:
        """Apply all merges in ascending rank order and return the token ids of each word."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            postings = np.concatenate(self._index.pop(rank))
            if (positions := np.sort(postings[self._rank[postings] == rank])).size:
                self._merge(positions, rank)
        live_positions = np.flatnonzero(self._is_live)
        offsets = np.searchsorted(live_positions, self._bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self._token[live_positions])

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        deferred = positions[:0]
        if (np.diff(self._word[positions]) == 0).any():
            can_merge = self._due(positions, rank)
            positions, deferred = positions[can_merge], positions[~can_merge]
        removed = self._after[positions]
        successors = self._after[removed]
        self._token[positions] = rank
        self._is_live[removed], self._rank[removed] = False, NO_RANK
        self._after[positions], self._before[successors] = successors, positions

        predecessors = self._before[positions]
        is_new = predecessors != self._outside
        is_new[1:] &= predecessors[1:] != positions[:-1]
        self._post(
            np.concatenate(
                [positions, predecessors[is_new], deferred[self._is_live[deferred]]]
            )
        )

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return a mask of positions that can merge in one batch with left-to-right semantics.

        In an overlapping run such as 'aaaa', only alternate pairs can merge. If a merge creates a
        lower-ranked pair, which is possible with custom vocabularies, the remaining merges in that
        word are deferred until that pair is processed.
        """
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        can_merge = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0

        candidates = positions[can_merge]
        successors = self._after[self._after[candidates]]
        is_adjacent = np.append(False, successors[:-1] == candidates[1:])
        left = np.where(is_adjacent, rank, self._token[self._before[candidates]])
        get_ranks = self._vocabulary.merge_ranks
        preempts = (
            np.minimum(get_ranks(left, rank), get_ranks(rank, self._token[successors]))
            < rank
        )
        preempted_words = np.maximum.accumulate(
            np.where(preempts, self._word[candidates], -1)
        )
        can_merge[can_merge] = (
            np.append(-1, preempted_words[:-1]) != self._word[candidates]
        )
        return can_merge

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at these positions. Their previous entries become stale."""
        left = self._token[positions]
        right = self._token[self._after[positions]]
        self._rank[positions] = ranks = self._vocabulary.merge_ranks(left, right)
        order = np.argsort(ranks)[: np.count_nonzero(ranks != NO_RANK)]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        spans = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), spans, strict=True):
            if rank not in self._index:
                heapq.heappush(self._pending, rank)
            self._index.setdefault(rank, []).append(positions[start:end])
