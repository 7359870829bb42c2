"""Tests for compaction, which keeps table appends and reads cheap as loads accumulate."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import Journal
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import ERROR_LOG, LONG, schema_of
from pagetide.sources.tables import AppendTable
from tests import awkward
from tests.helpers import SimulatedJobFailure, assert_rows_equal, stop

ROWS = awkward.ERROR_LOG


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the table on each call to simulate a job restart."""
    return partial(
        AppendTable, Folder(spark, tmp_path), ERROR_LOG, ["id"], dated_by="created_at"
    )


def append_batches(table: AppendTable, num_batches: int) -> list[int]:
    batches = (
        create_local_df(table.folder.spark, ROWS[n::num_batches], ERROR_LOG)
        for n in range(num_batches)
    )
    return [
        table.append(batch_df, tag=f"load-{n}") for n, batch_df in enumerate(batches)
    ]


def test_failure_during_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    append_batches(writer := table(), 3)
    original_write = Journal.write
    for failing_write in (stop, lambda *args: stop(original_write(*args))):
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(Journal, "write", failing_write)
            writer.compact()
        writer.remove_replaced(after=timedelta(0))
        assert_rows_equal(table().read(), ROWS)

    snapshot_df = table().read()
    writer.compact()
    writer.remove_replaced()
    assert_rows_equal(snapshot_df.union(table().read()), ROWS * 2)
    assert len(table().superseded()) == 3
    writer.remove_replaced(after=timedelta(0))
    assert table().superseded() == []
    assert_rows_equal(
        spark.read.parquet(writer.folder.path).select(ERROR_LOG.names), ROWS
    )


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(table):
    append_batches(table(), 2)
    reopened_table = table()
    reopened_table.compact()
    reopened_table.remove_replaced(after=timedelta(0))
    assert [Path(path).exists() for path in reopened_table.superseded()] == [True, True]
    assert_rows_equal(reopened_table.read(), ROWS)


def test_compacted_files_are_close_to_target_size(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), schema_of(id=LONG), ["id"])
    table.append(spark.range(40_000, numPartitions=20).selectExpr("xxhash64(id) AS id"))
    for _ in range(2):
        table.compact(target_bytes=100_000)
    sizes = [
        Path(file.removeprefix("file:")).stat().st_size
        for file in table.read().inputFiles()
    ]
    assert len(sizes) == 4 and max(sizes) <= 100_000 and table.load_count() == 2
    assert table.read().distinct().count() == 40_000


def test_read_raises_when_loads_exist_without_journal(table, tmp_path):
    (tmp_path / "load=0000000001_").mkdir()
    with pytest.raises(ValueError, match="no journal"):
        table().read()
