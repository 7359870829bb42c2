"""Tests that a job's reads and state scale with batch size, not with site size or history."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    lit,
    spark_partition_id,
    upper,
    when,
)

from pagetide.plans.ingest import Ingester
from pagetide.runtime.folders import Folder
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.schemas import LONG, RAW_REQUESTS, SITE_OBJECTS, STRING, schema_of
from pagetide.sources.bucketed import BucketedLog
from pagetide.sources.catalog import Catalog
from pagetide.sources.lookups import SortedLookup
from pagetide.sources.stores import LogStore, open_object_store
from pagetide.streaming.seen import SeenIds, _build_pruning_filter
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    get_file_mtimes,
    get_physical_plan,
    collect_rows,
    write_table,
)


def make_site_objects_df(spark, num_pages: int):
    return spark.range(num_pages).select(
        format_string("site/%d.html", "id").alias("object_name"),
        col("id").alias("size_bytes"),
        lit(awkward.at(0)).alias("updated_at"),
        lit("text").alias("body"),
    )


def names(spark, *values):
    return create_local_df(spark, zip(values), schema_of(object_name=STRING))


def test_sorted_lookup_prunes_files_without_missing_keys(spark, tmp_path):
    objects_df = make_site_objects_df(spark, 4000)
    SortedLookup.write(
        objects_df, "object_name", Folder(spark, tmp_path), segment_rows=250
    )
    lookup = SortedLookup(Folder(spark, tmp_path), SITE_OBJECTS, "object_name")
    assert lookup.near(objects_df).count() == 4000
    candidates_df = lookup.near(names(spark, "site/1234.html", "", "zebra"))
    assert (
        len(candidates_df.inputFiles()) == 1
        and candidates_df.filter("size_bytes = 1234").count() == 1
    )
    missing_keys_df = names(
        spark, *(f"site/{page_id}.php" for page_id in range(0, 4000, 40))
    )
    assert len(lookup.near(missing_keys_df).inputFiles()) <= 3


def test_small_batch_avoids_full_scan_of_large_site(
    spark, tmp_path, no_broadcast, monkeypatch
):
    object_store = open_object_store(spark, tmp_path / "site")
    log_store = LogStore(spark, tmp_path / "logs")
    object_store.initialize(make_site_objects_df(spark, 4000))
    rows_read, original_near = [], SortedLookup.near

    def near_spy(lookup, keys):
        rows_read.append((candidates_df := original_near(lookup, keys)).count())
        return candidates_df

    def ingest_request(request_id: int, path: str) -> None:
        folder = Folder(spark, tmp_path / "catalog")
        catalog = Catalog.of_store(
            object_store, folder, segment_rows=250, scanned_bytes=10_000
        )
        raw_df = create_local_df(
            spark, [awkward.make_raw_request(request_id, path)], RAW_REQUESTS
        )
        Ingester(log_store, catalog, outputs=("responses",)).ingest(raw_df)

    monkeypatch.setattr(SortedLookup, "near", near_spy)
    ingest_request(1, "/77.html")
    index_mtimes = get_file_mtimes(tmp_path / "catalog")
    object_store.upsert(
        create_local_df(spark, [awkward.stored("site/77.html", "new")], SITE_OBJECTS)
    )
    ingest_request(2, "/77.html")
    ingest_request(3, "/77.php")
    assert_rows_equal(
        log_store.responses.read().select("served_bytes"), [(77,), (10,), (None,)]
    )
    assert 0 < rows_read[0] == rows_read[1] < 400 and rows_read[2] == 0
    assert get_file_mtimes(tmp_path / "catalog") == index_mtimes


def test_catalog_reflects_input_table_changes(spark, tmp_path):
    catalog = Catalog.of_table(
        str(tmp_path), Folder(spark, tmp_path / "catalog"), scanned_bytes=0
    )
    for body, expected_body in [("text", ""), (None, None)]:
        write_table(
            tmp_path / "site_objects.parquet", [awkward.stored("a", body)], SITE_OBJECTS
        )
        assert_rows_equal(
            catalog.covering(names(spark, "a", "a")).select("body"), [(expected_body,)]
        )


def test_seen_ids_deduplicate_exactly_across_compactions(spark, tmp_path):
    rng = random.Random(0)
    seen_ids = SeenIds(Folder(spark, tmp_path))
    added_ids = set()
    all_ids = [*range(-200, 200), awkward.SMALLEST_ID, awkward.GREATEST_ID]
    all_ids += [rng.getrandbits(63) for _ in range(100)]
    for batch_ids in [all_ids[::2], all_ids[::3], all_ids]:
        batch = Snapshot(create_local_df(spark, zip(batch_ids), schema_of(id=LONG)))
        assert_rows_equal(
            seen_ids.unseen(batch, "id").rows, zip(set(batch_ids) - added_ids)
        )
        seen_ids.add(batch.rows, "id")
        seen_ids.compact()
        added_ids |= set(batch_ids)
    assert seen_ids.read().count() == len({record_id >> 6 for record_id in all_ids})


def test_sequential_ids_use_under_one_bit_each_and_late_ids_push_down_filters(
    spark, tmp_path
):
    seen_ids = SeenIds(Folder(spark, tmp_path))
    num_ids = 3_000_000
    seen_ids.add(spark.range(num_ids).filter("hash(id) % 50 != 0"), "id")
    assert 8 * seen_ids.stored_bytes() / num_ids < 1
    word_indices_df = create_local_df(
        spark, zip([7, 46_000, 46_001]), schema_of(word=LONG)
    )
    pruned_df = seen_ids.read().filter(_build_pruning_filter(word_indices_df))
    assert pruned_df.count() == 3 and "PushedFilters: [Or(" in get_physical_plan(
        pruned_df
    )


@pytest.mark.parametrize(
    "forgotten", [False, True], ids=["as written", "in a new catalog"]
)
def test_bucketed_join_avoids_shuffle_and_splits_skewed_key(
    spark, tmp_path, no_broadcast, forgotten
):
    client_ip = when(col("id") % 3 == 0, "gateway").otherwise(
        (col("id") % 997).cast("string")
    )
    requests_df = spark.range(30_000).withColumn("client_ip", client_ip)
    lookup_df = requests_df.select(
        "client_ip", upper("client_ip").alias("country")
    ).distinct()
    BucketedLog.publish(
        requests_df, lookup_df.filter("client_ip != '1'"), Folder(spark, tmp_path), 8
    )
    for table in spark.catalog.listTables(pattern="bucketed_*") if forgotten else []:
        spark.sql(f"DROP TABLE {table.name}")

    joined_df = BucketedLog(Folder(spark, tmp_path)).denormalized()
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)
    match_count = count_if(col("country") == upper("client_ip"))
    sizes = [
        size
        for _, size in collect_rows(
            joined_df.groupBy(spark_partition_id()).agg(match_count)
        )
    ]
    assert (
        sum(sizes) == requests_df.filter("client_ip != '1'").count()
        and max(sizes) < 30_000 / 5
    )
