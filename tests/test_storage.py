"""Tests for output tables, scratch space, the log database and relational tables."""

import os
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pagetide.runtime.folders import Folder
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot, create_scratch_folder, scratch_scope
from pagetide.runtime.session import run_concurrently
from pagetide.schemas import ERROR_LOG, LONG, REQUEST_LOG, STRING, schema_of
from pagetide.sources.database import LogDatabase
from pagetide.sources.tables import AppendTable, UpsertTable
from pagetide.streaming.runner import Checkpoint, await_streams, write_files
from tests import awkward
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows

KEY_VALUE_SCHEMA = schema_of(key=LONG, value=STRING)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, KEY_VALUE_SCHEMA)


def test_append_table_skips_duplicate_tags_and_existing_keys(spark, tmp_path, pairs):
    table = AppendTable(Folder(spark, tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])
    assert_rows_equal(table.read(), [])
    assert table.append(pairs((1, "a")), tag="batch-11") == 1
    assert table.append(pairs((1, "a")), tag="batch-11") == 0
    assert table.append(pairs((2, "b")), tag="batch-1") == 1
    assert table.append_missing(pairs((2, "other"), (3, "c"))) == 1
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert spark.read.parquet(table.folder.path).count() == 3


def test_failed_append_commits_no_rows(spark, tmp_path, pairs):
    table = AppendTable(Folder(spark, tmp_path), KEY_VALUE_SCHEMA, ["key"])
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('full'), '') AS value"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, tag="first")
    table.append(pairs((1, "a")), tag="first")
    assert_rows_equal(table.read(), [(1, "a")])


def test_read_days_prunes_date_partitions(spark, tmp_path):
    table = AppendTable(
        Folder(spark, tmp_path), ERROR_LOG, ["id"], dated_by="created_at"
    )
    table.append(create_local_df(spark, awkward.ERROR_LOG, ERROR_LOG))
    filtered_df = table.read_days(date(2025, 3, 11), date(2025, 3, 13))
    assert [row[0] for row in collect_rows(filtered_df)] == [7]
    assert "PartitionFilters: [isnotnull(log_date" in get_physical_plan(filtered_df)


def test_read_stream_handles_empty_first_load(spark, tmp_path):
    table = AppendTable(
        Folder(spark, tmp_path / "table"), ERROR_LOG, ["id"], dated_by="created_at"
    )
    for rows in ([], awkward.ERROR_LOG[:4], awkward.ERROR_LOG[4:]):
        table.append(create_local_df(spark, rows, ERROR_LOG))
        await_streams(
            write_files(
                table.read_stream(), f"{tmp_path}/copy", Checkpoint(f"{tmp_path}/at")
            )
        )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/copy"), awkward.ERROR_LOG)


def test_upsert_table_returns_latest_rows_across_compactions(spark, tmp_path, pairs):
    table = UpsertTable(Folder(spark, tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.COMPACT_AFTER = 3
    expected = {}
    for step in range(8):
        changes = {step % 3: f"v{step}", 10 + step: None}
        table.upsert(pairs(*changes.items()), tag=f"step-{step}")
        table.upsert(pairs((0, "replayed")), tag="step-0")
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert table.load_count() == 10


def test_key_lookup_reads_one_partition_and_skips_superseded_loads(
    spark, tmp_path, pairs
):
    table = UpsertTable(Folder(spark, tmp_path), KEY_VALUE_SCHEMA, ["key"], parts=8)
    table.upsert(pairs(*[(key, "first") for key in range(100)]))
    table.upsert(pairs((5, "second"), (6, "second")))
    table.compact()
    table.upsert(pairs((5, "third")))
    table.upsert(pairs())
    matched_df = table.read_keys(pairs((5, None)))
    assert_rows_equal(matched_df, [(5, "third")])
    loads, partitions = zip(
        *(Path(file).parts[-3:-1] for file in matched_df.inputFiles()), strict=True
    )
    assert (
        sorted(loads) == ["load=0000000003_base", "load=0000000004_"]
        and len(set(partitions)) == 1
    )
    assert_rows_equal(table.read_keys(pairs()), [])
    assert table.read().count() == 100
    with pytest.raises(ValueError, match="another number of parts"):
        UpsertTable(table.folder, KEY_VALUE_SCHEMA, ["key"], parts=4).read_keys(
            pairs((5, None))
        )


def test_append_avoids_small_files_in_date_partitions(spark, tmp_path):
    table = AppendTable(
        Folder(spark, tmp_path), ERROR_LOG, ["id"], dated_by="created_at"
    )
    table.append(create_local_df(spark, awkward.ERROR_LOG, ERROR_LOG).repartition(6))
    assert len(table.read().inputFiles()) == 2


def test_snapshot_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with Snapshot(spark.range(10), total=F.sum("id")) as snapshot:
        assert (snapshot.count, snapshot.metrics) == (10, {"total": 45})
        file = Path(snapshot.rows.inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer = create_scratch_folder(spark)
    with scratch_scope():
        inner = run_concurrently(
            spark,
            lambda: create_scratch_folder(spark),
            lambda: create_scratch_folder(spark),
        )
        assert all(folder.exists() for folder in inner)
    assert outer.exists() and not any(folder.exists() for folder in inner)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def database(spark, tmp_path):
    return LogDatabase(spark, f"logs_{uuid.uuid4().hex}", str(tmp_path / "it's here"))


def test_database_setup_and_load_are_idempotent(spark, database):
    errors_df = create_local_df(spark, awkward.ERROR_LOG * 2, ERROR_LOG)
    database.load("errors", errors_df.filter("id < 5"))
    LogDatabase(spark, database.name).load("errors", errors_df)
    assert_rows_equal(database.table("errors"), awkward.ERROR_LOG)


def test_database_applies_column_defaults_and_rejects_null_ids(spark, database):
    spark.sql(
        f"INSERT INTO {database.name}.requests (id, created_at) VALUES (1, timestamp(0))"
    )
    database.load(
        "requests",
        create_local_df(spark, [(2, awkward.at(0), *[None] * 8)], REQUEST_LOG),
    )
    defaults = ("", "", "", "", "", 0, "", "")
    assert_rows_equal(
        database.table("requests").drop("created_at"), [(1, *defaults), (2, *defaults)]
    )
    with pytest.raises(PySparkException, match="errors.id must not be null"):
        database.load(
            "errors",
            create_local_df(spark, [(None, awkward.at(0), "/", 400)], ERROR_LOG),
        )
