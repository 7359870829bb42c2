"""Best-fit packing of documents into training sequences (Ding et al., ICML 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of
bounded size, and each group is packed by best-fit decreasing in its own task. A group wastes about
half a sequence out of a few thousand, so this is nearly as efficient as a single global packing.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pagetide.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    encode_by_word,
    to_byte_buffer,
)
from pagetide.llm.tables import SaltedRows, text_or_empty
from pagetide.llm.word_tokenizer import LazyTokenizer, WordTokenizer
from pagetide.schemas import BINARY, INT, LONG, schema_of, with_columns

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_PER_GROUP = 8192


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: Path | str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split the result every ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` (token offset in the document),
    ``length`` and ``ids`` encoded as little-endian uint32. Null or empty text yields one piece
    containing only ``eos_id``. Every row is treated as a document, including duplicates and rows
    with a null id. Other columns are dropped, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        LazyTokenizer(tokenizer_json)
    )
    if not _supports_word_level_encoding(docs.sparkSession, tokenizer_broadcast):
        raise ValueError("this tokenizer does not encode each word by itself")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in encode_by_word(
            batches, WordTokenizer(tokenizer_broadcast.value).encode
        ):
            ids_with_eos = np.insert(
                token_ids.values.to_numpy().astype(TOKEN_ID_DTYPE),
                token_ids.offsets[1:],
                eos_id,
            )
            doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": from_byte_buffer(
                        ids_with_eos,
                        lengths_to_offsets(lengths * TOKEN_ID_DTYPE.itemsize),
                        pa.binary(),
                    ),
                }
            )

    texts_df = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    schema = with_columns(
        texts_df.schema[:1], piece=INT, start=LONG, length=LONG, ids=BINARY
    )
    return texts_df.mapInArrow(tokenize_and_split, schema)


def _supports_word_level_encoding(
    spark: SparkSession, tokenizer_broadcast: Broadcast
) -> bool:
    """Check whether the tokenizer encodes each word independently.

    Runs in a task, not on the driver, because a process retains about 50 MB after loading a tokenizer.
    """

    def check_tokenizer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch(
                {"works": [WordTokenizer(tokenizer_broadcast.value).works_by_word()]}
            )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_tokenizer, "works boolean")
        .collect()[0]
        .works
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. All other columns are
    passed through, so drop ``ids`` first if only the layout is needed. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Ties in length are broken by id, so the layout is deterministic.
    The exception is heavily duplicated rows, which are salted across many groups on each run.
    """
    pieces = pieces.drop("sequence_id", "offset")
    grouped, pack_group = _prepare_packing_groups(pieces, capacity, group_pieces)
    schema = with_columns(pieces.schema.toNullable(), sequence_id=LONG, offset=LONG)
    return grouped.applyInArrow(pack_group, schema)


def pack_sequences(
    pieces: DataFrame, capacity: int, group_pieces: int = 2048
) -> DataFrame:
    """Pack the output of :func:`tokenize_into_pieces` into sequences, shuffling token ids only once.

    Each row has a ``sequence_id``, its token ``ids``, and arrays describing its pieces in order:
    ``doc_ids``, ``pieces`` (piece indices), ``offsets`` and ``checksums`` (CRC-32 of each piece's
    ids before packing). Duplicate pieces and null ids are packed normally. Other columns are dropped,
    and empty input returns no rows. A task holds about ``group_pieces`` pieces at a time.
    """
    pieces = pieces.select(
        "doc_id", "piece", "length", "ids", crc32("ids").alias("checksum")
    )
    grouped, pack_group = _prepare_packing_groups(pieces, capacity, group_pieces)
    element_types = {
        "doc_id": pieces.schema[0].dataType,
        "piece": INT,
        "offset": LONG,
        "checksum": LONG,
    }

    def build_sequences(group: pa.Table) -> pa.Table:
        token_ids = group["ids"].combine_chunks()
        layout = pack_group(
            group.drop_columns("ids").append_column("row", [np.arange(len(group))])
        )
        layout = layout.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_bounds = np.append(
            np.flatnonzero(layout["offset"].to_numpy() == 0), len(layout)
        )
        token_bytes, piece_bounds = to_byte_buffer(
            token_ids.take(layout["row"].to_numpy())
        )
        sequences = {
            "sequence_id": layout["sequence_id"].take(sequence_bounds[:-1]),
            "ids": from_byte_buffer(
                token_bytes, piece_bounds[sequence_bounds], pa.binary()
            ),
        }
        for name in element_types:
            sequences[f"{name}s"] = pa.ListArray.from_arrays(
                sequence_bounds, layout[name].combine_chunks()
            )
        return pa.table(sequences)

    array_fields = {
        f"{name}s": ArrayType(data_type) for name, data_type in element_types.items()
    }
    return grouped.applyInArrow(
        build_sequences, schema_of(sequence_id=LONG, ids=BINARY, **array_fields)
    )


def _prepare_packing_groups(
    pieces: DataFrame, capacity: int, group_pieces: int
) -> tuple[GroupedData, Callable[[pa.Table], pa.Table]]:
    """Return the pieces grouped by salted hash, and a function that packs one group."""
    # Rows with a null id are distinguished by their content.
    content = when(col("doc_id").isNull(), to_json(struct("*")))
    key = xxhash64("doc_id", "piece", content).alias("key")
    salted = SaltedRows(pieces.select(struct("*").alias("row"), key))
    num_groups = max(1, math.ceil(salted.count / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bin_ids, offsets = pack_best_fit(group["length"].to_pylist(), capacity)
        sequence_ids = (
            np.array(bin_ids, np.int64) * num_groups + group["sequence_id"][0].as_py()
        )
        layout = group.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return layout.append_column("offset", pa.array(offsets, pa.int64()))

    # The group id is also the id of the group's first sequence.
    group_id = pmod(xxhash64("key", "_salt"), lit(num_groups))
    bucketed_df = salted.rows.select("row.*", group_id.alias("sequence_id"))
    return bucketed_df.groupBy("sequence_id"), pack_group


def assemble_sequences(layout_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Use this for a stored layout; otherwise :func:`pack_sequences` saves a shuffle. A sequence has at
    most as many pieces as tokens, so the groups are small. Null ids are kept in ``doc_ids``, other
    columns are dropped, and empty input returns no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        layout_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bin ids and offsets."""
    bin_ids, offsets = [], []
    open_bins, num_bins = BinCapacityTree(capacity), 0
    for length in lengths:
        if not 0 < (length or 0) <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        bin_id, remaining = open_bins.take(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bin_ids, offsets


class BinCapacityTree:
    """A max segment tree that indexes bins by remaining capacity.

    Each leaf stores its capacity value if some bin has exactly that much remaining, otherwise 0.
    Each internal node stores the maximum of its subtree. ``put`` and ``take`` are O(log capacity).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``. Return ``(bin_id, remaining)``, or None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2
