import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id
from xxhash import xxh64_intdigest

from pagetide.llm import queries, sharding
from pagetide.runtime.session import default_settings
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import documents, make_edge_case_rows, records


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def expected_shard(doc_id: int | None, num_shards: int) -> int:
    return jump_consistent_hash(
        42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42), num_shards
    )


def assert_contiguous_slots(rows: list[dict]) -> None:
    shard_sizes = Counter(row["shard"] for row in rows)
    assignments = sorted((row["shard"], row["slot"]) for row in rows)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 100_000))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    actual = sharding.jump_hash(np.array(keys, np.uint64), num_shards)
    assert actual.tolist() == [jump_consistent_hash(key, num_shards) for key in keys]


@pytest.mark.parametrize("rows", [make_edge_case_rows() * 3, []], ids=["odd", "empty"])
def test_assigns_unique_slot_to_each_row(spark, rows):
    docs = documents(spark, rows)
    sharded_df = sharding.assign_shards(docs.withColumn("slot", docs.text), 3)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    expected = [
        (doc_id, text, "cell", expected_shard(doc_id, 3)) for doc_id, text in rows
    ]
    assert_rows_equal(sharded_df.select("doc_id", "text", "cell", "shard"), expected)
    assert_contiguous_slots(records(sharded_df))


def test_slot_assignment_spreads_skewed_key_across_tasks(spark):
    skewed_df = spark.range(24_000).selectExpr("if(id % 3 = 0, 0, id) AS source")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = sharding.assign_shards(skewed_df, 4, key="source")
        rows = records(sharded_df.withColumn("task", spark_partition_id()))
    assert_contiguous_slots(rows)
    hot_key_rows = [row for row in rows if row["source"] == 0]
    assert [row["shard"] for row in hot_key_rows] == [expected_shard(0, 4)] * 8000
    assert max(Counter(row["task"] for row in hot_key_rows).values()) < 3000


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    reassigned_rows = records(
        sharding.find_reassigned_rows(spark.range(20_000), 8, 10, key="id")
    )
    assert {row["new_shard"] for row in reassigned_rows} == {8, 9}
    assert len(reassigned_rows) == pytest.approx(20_000 * 2 / 10, rel=0.05)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharding.write_shards(
        documents(spark, make_edge_case_rows()), str(tmp_path / "shards"), 4
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert_rows_equal(
        written_df,
        [
            (doc_id, text, expected_shard(doc_id, 4))
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_sample_data_is_sharded_by_key(spark, sample_dir):
    def make_expected_row(doc_id, text, **_):
        data = text.encode()
        shards = expected_shard(doc_id, 40), expected_shard(doc_id, 41)
        return doc_id, len(data) + 16, zlib.crc32(data), "key", *shards

    result = queries.document_shards(spark, sample_dir).toArrow()
    assert_rows_equal(
        result.drop("slot"),
        [make_expected_row(**row) for row in read_records(sample_dir, "documents")],
    )
    assert_contiguous_slots(result.to_pylist())
    assert all(row["grown_shard"] in (row["shard"], 40) for row in result.to_pylist())


def test_resharding_and_writes_handle_edge_cases_and_empty_input(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows()).withColumn("shard", lit("clash"))
    assignments_df = docs.select(
        "doc_id", *(sharding.shard_for_key(col("doc_id"), n) for n in (2, 9))
    )
    reassigned_df = sharding.find_reassigned_rows(docs, 2, 9).select(
        "doc_id", "shard", "new_shard"
    )
    assert_rows_equal(
        reassigned_df, [row for row in assignments_df.collect() if row[1] != row[2]]
    )
    assert sharding.find_reassigned_rows(docs.limit(0), 2, 9).collect() == []
    sharding.write_shards(docs, str(tmp_path / "some"), 3)
    sharding.write_shards(docs.limit(0), str(tmp_path / "none"), 3)
    assert spark.read.parquet(str(tmp_path / "some")).count() == len(
        make_edge_case_rows()
    )
    assert not list((tmp_path / "none").glob("shard=*"))
