import json
import math
import os
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagetide.llm import packing, queries
from pagetide.llm.tables import get_tokenizer_path
from pagetide.llm.word_tokenizer import LazyTokenizer
from tests.helpers import assert_rows_equal, get_physical_plan, read_records
from tests.llm.corpus import documents, make_edge_case_rows, records


def expected_pieces(rows, capacity, tokenizer_file=queries.PACKING_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def sequence_lengths(assignments: list[dict]) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(assignments, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_assigns_each_item_to_tightest_bin(case):
    capacity, lengths = case
    free_space = []
    for length, bin_index, offset in zip(
        lengths, *packing.pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        free_space += [capacity] * (bin_index == len(free_space))
        assert free_space[bin_index] == best_fit_space == capacity - offset
        free_space[bin_index] -= length


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    pieces = packing.tokenize_into_pieces(
        documents(spark, make_edge_case_rows()), get_tokenizer_path(name), 100, 1
    )
    assert_rows_equal(pieces, expected_pieces(make_edge_case_rows(), 100, name))


def test_tokenizer_is_loaded_once_per_worker(spark):
    definition = get_tokenizer_path(queries.PACKING_TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(LazyTokenizer(definition))

    def add_token(batches):
        for _ in batches:
            num_added = broadcast_tokenizer.value.add_tokens(["<made-up>"])
            yield pa.record_batch({"worker": [os.getpid()], "added": [num_added]})

    task_results = spark.range(64, numPartitions=64).mapInArrow(
        add_token, "worker long, added long"
    )
    worker_pids, added_counts = zip(*task_results.collect(), strict=True)
    assert sum(added_counts) == len(set(worker_pids)) < len(worker_pids)


def test_sequences_preserve_all_pieces_across_groups(spark):
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    pieces = packing.tokenize_into_pieces(
        documents(spark, make_edge_case_rows()), tokenizer_path, 512, 1
    )
    assignments = packing.assign_pieces_to_sequences(
        pieces.withColumn("offset", pieces.piece), 512, group_pieces=50
    )
    assert max(sequence_lengths(records(assignments))) <= 512
    unpacked_pieces = [
        (doc_id, sequence["ids"][4 * start : end and 4 * end])
        for sequence in records(packing.assemble_sequences(assignments))
        for doc_id, start, end in zip(
            sequence["doc_ids"],
            sequence["offsets"],
            [*sequence["offsets"][1:], None],
            strict=True,
        )
    ]
    expected = [(row[0], row[4]) for row in expected_pieces(make_edge_case_rows(), 512)]
    assert sorted(unpacked_pieces, key=repr) == sorted(expected, key=repr)


def test_single_pass_packing_matches_assign_then_assemble(spark):
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    pieces = packing.tokenize_into_pieces(
        documents(spark, make_edge_case_rows()), tokenizer_path, 512, 1
    )
    packed = packing.pack_sequences(
        pieces.withColumn("row", pieces.piece), 512, group_pieces=50
    )
    with_checksums = pieces.drop("start").selectExpr("*", "crc32(ids) AS checksum")
    assembled = packing.assemble_sequences(
        packing.assign_pieces_to_sequences(with_checksums, 512, group_pieces=50)
    )
    assert_rows_equal(packed.select(assembled.columns), assembled.collect())
    assert get_physical_plan(packed).count("Exchange") == 1
    assert packing.pack_sequences(pieces.limit(0), 512).collect() == []
    assert (
        packing.assemble_sequences(
            packing.assign_pieces_to_sequences(pieces.limit(0), 512)
        ).collect()
        == []
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(doc_id, "same length " * 300) for doc_id in range(40)]
    piece_dfs = (
        queries.build_training_pieces(documents(spark, rows, num_partitions))
        for num_partitions in (1, 5)
    )
    first, second = (packing.assign_pieces_to_sequences(df, 4096) for df in piece_dfs)
    assert_rows_equal(first, second.collect())


def test_heavily_duplicated_row_is_spread_across_groups(spark):
    pieces = spark.range(24_000).selectExpr("if(id % 3 = 0, null, id)", "0", "100L")
    assignments = packing.assign_pieces_to_sequences(
        pieces.toDF("doc_id", "piece", "length"), 100, group_pieces=2000
    )
    sequence_ids = {piece["sequence_id"] for piece in records(assignments)}
    assert len(sequence_ids) == 24_000
    assert (
        max(Counter(sequence_id % 12 for sequence_id in sequence_ids).values()) < 4000
    )


def test_sample_packing_is_near_optimal(spark, sample_dir):
    assignments = queries.packed_pieces(spark, sample_dir).toArrow()
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    expected = [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 4096)]
    assert_rows_equal(assignments.select(range(5)), expected)
    lengths = sequence_lengths(assignments.to_pylist())
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.assign_pieces_to_sequences(
            queries.build_training_pieces(documents(spark, [])), 9
        ).collect()
        == []
    )


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    definition = json.loads(
        get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    definition["normalizer"] = {"type": "Prepend", "prepend": " "}
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="each word by itself"):
        packing.tokenize_into_pieces(
            documents(spark, []), tmp_path / "tokenizer.json", 100, 1
        )
