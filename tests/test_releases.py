"""Tests for atomic releases: after any failure, readers see either the old or the new state."""

import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from pagetide.plans.site import export_site_version
from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import VersionedOutput, Journal
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import SITE_OBJECTS
from pagetide.sources import releases
from pagetide.sources.buckets import MountedBucket
from pagetide.sources.releases import ReleaseStore
from tests.awkward import at, stored
from tests.helpers import (
    SimulatedJobFailure,
    assert_rows_equal,
    get_file_mtimes,
    get_physical_plan,
    stop,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DiskFullBucket(MountedBucket):
    """Bucket that writes half of each object, then raises a quota error."""

    def write(self, name: str, content) -> None:
        super().write(name, content[: len(content) // 2])
        raise PermissionError("over quota")


@pytest.fixture
def objects(spark):
    return lambda **bodies: create_local_df(
        spark, map(stored, bodies, bodies.values()), SITE_OBJECTS
    )


def assert_release(spark, location: Path, version: int, **bodies: str | None) -> None:
    actual_df = ReleaseStore(spark, location).read()
    assert_rows_equal(
        actual_df, [(*stored(name, body), version) for name, body in bodies.items()]
    )


def test_publish_is_atomic_and_idempotent_across_failures(
    spark, tmp_path, objects, monkeypatch
):
    assert_release(spark, tmp_path, 0)
    store = ReleaseStore(spark, tmp_path)
    changes_df = objects(b="new", c="")
    assert store.publish(1, objects(a=None, b="old"))

    with pytest.raises(PySparkException, match="over quota"):
        ReleaseStore(spark, tmp_path, DiskFullBucket(f"file:{tmp_path}")).publish(
            2, changes_df
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Journal, "write", stop)
        store.publish(2, changes_df)
    assert_release(spark, tmp_path, 1, a=None, b="old")

    assert store.publish(2, changes_df)
    manifest = tmp_path / "manifests" / "0000000002.commit"
    manifest.write_text(manifest.read_text()[:-2])
    assert_release(spark, tmp_path, 1, a=None, b="old")

    before = get_file_mtimes(tmp_path)
    assert ReleaseStore(spark, tmp_path).publish(2, changes_df)
    assert_release(spark, tmp_path, 2, a=None, b="new", c="")
    assert before.items() < (after := get_file_mtimes(tmp_path)).items()
    assert not store.publish(2, changes_df) and get_file_mtimes(tmp_path) == after


def test_commit_adds_manifest_without_moving_data_files(spark, tmp_path, objects):
    with ReleaseStore(spark, tmp_path).drafting(1) as draft:
        draft.put(objects(a="x"))
        draft_mtimes = get_file_mtimes(tmp_path)
        assert_release(spark, tmp_path, 0)
    changed_files = dict(get_file_mtimes(tmp_path).items() ^ draft_mtimes.items())
    assert draft_mtimes and {path.parent.name for path in changed_files} == {
        "manifests"
    }


def test_pack_writer_uses_bounded_memory(tmp_path):
    names = [f"{number}.html" for number in range(150)]
    allocated_bytes = []

    def generate_batches():
        baseline_bytes = pa.total_allocated_bytes()
        for name in names:
            yield pa.record_batch(
                {"object_name": [name], "body": [name.ljust(1 << 20)]}
            )
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    output_batches = releases._write_packs(
        MountedBucket(f"file:{tmp_path}"), "packs", generate_batches()
    )
    pack_paths = [tmp_path / batch["pack"][0].as_py() for batch in output_batches]
    assert len(pack_paths) == 2 and max(allocated_bytes) < 16 << 20
    rows = [row for path in pack_paths for row in pq.read_table(path).to_pylist()]
    assert [row["object_name"] for row in rows] == names
    assert all(row["body"] == row["object_name"].ljust(1 << 20) for row in rows)


def test_layer_compaction_and_release_rollback(spark, tmp_path, objects, monkeypatch):
    monkeypatch.setattr(releases, "MAX_LAYERS", 3)
    store = ReleaseStore(spark, tmp_path)
    for version, bodies in enumerate(
        [{"a": "1", "b": "1"}, {"b": "2"}, {"b": "3"}, {"c": "4"}], 1
    ):
        store.publish(version, objects(**bodies))
    assert_release(spark, tmp_path, 4, a="1", b="3", c="4")
    assert len({Path(pack).parent for pack in store.read().inputFiles()}) == 2
    with store.drafting(5, based_on=2):
        assert store.read(2).count() == 2
    assert_release(spark, tmp_path, 5, a="1", b="2")
    with pytest.raises(ValueError, match="is 6, not 7"):
        store.publish(7, objects())


@pytest.mark.parametrize("max_layers", [2, 32], ids=["folded", "layered"])
def test_diff_between_any_two_releases(
    spark, tmp_path, no_broadcast, monkeypatch, max_layers
):
    def make_objects(**bodies: str | None):
        rows = [(name, len(body or ""), at(0), body) for name, body in bodies.items()]
        return create_local_df(spark, rows, SITE_OBJECTS)

    monkeypatch.setattr(releases, "MAX_LAYERS", max_layers)
    store = ReleaseStore(spark, tmp_path)
    store.publish(1, make_objects(a="1", b="1", image=None))
    store.publish(2, make_objects(a="1", b="22", c=""))
    store.publish(3, make_objects(b="1", d="333"))
    with store.drafting(4, based_on=1) as draft:
        draft.put(make_objects(a="4"))

    assert_rows_equal(
        store.differences(1, 2), [("b", "changed", 1, 2), ("c", "added", None, 0)]
    )
    assert_rows_equal(
        store.differences(1, 3), [("c", "added", None, 0), ("d", "added", None, 3)]
    )
    removed = [("c", "removed", 0, None), ("d", "removed", 3, None)]
    assert_rows_equal(store.differences(3), [("a", "changed", 1, 1), *removed])
    assert_rows_equal(store.differences(0, 1).select("change"), [("added",)] * 3)
    assert_rows_equal(store.differences(4), [])
    plan = get_physical_plan(store.differences(1, 3))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_diff_covers_all_row_groups(spark, tmp_path):
    def make_pages(step: int, size: int):
        return spark.range(0, 40_000, step, numPartitions=1).selectExpr(
            "string(id) AS object_name",
            f"{size}L AS size_bytes",
            "timestamp_seconds(0) AS updated_at",
            f"rpad(string(id), {size}, 'x') AS body",
        )

    store = ReleaseStore(spark, tmp_path)
    store.publish(1, make_pages(step=1, size=1000))
    (metadata,) = map(pq.read_metadata, tmp_path.glob("packs/*/*.parquet"))
    row_group_bytes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 40_000 and max(row_group_bytes) < 16 << 20
    store.publish(2, make_pages(step=13_333, size=9))
    changed = [(str(i), "changed", 1000, 9) for i in (0, 13_333, 26_666, 39_999)]
    assert_rows_equal(store.differences(1, 2), changed)


def test_large_pages_are_written_in_small_arrow_batches(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    pages_df = session.range(400, numPartitions=1).selectExpr(
        "string(id) AS object_name",
        "100000L AS size_bytes",
        "timestamp_seconds(0) AS updated_at",
        "rpad(string(id), 100000, 'x') AS body",
    )
    store = ReleaseStore(session, tmp_path)
    store.publish(1, pages_df)
    (metadata,) = map(pq.read_metadata, tmp_path.glob("packs/*/*.parquet"))
    rows_per_group = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert max(rows_per_group) < 100 and session.conf.get(conf_key, None) is None
    assert_rows_equal(
        store.differences(0), [(str(n), "added", None, 100_000) for n in range(400)]
    )


def test_diff_compares_binary_objects_by_size_and_timestamp(spark, tmp_path):
    before = [(name, 5, at(0), None) for name in ("same", "grown", "rewritten")]
    after = [
        ("same", 5, at(0), None),
        ("grown", 6, at(0), None),
        ("rewritten", 5, at(1), None),
    ]
    store = ReleaseStore(spark, tmp_path)
    for version, rows in enumerate([before, after], 1):
        store.publish(version, create_local_df(spark, rows, SITE_OBJECTS))
    assert_rows_equal(
        store.differences(1),
        [("grown", "changed", 5, 6), ("rewritten", "changed", 5, 5)],
    )


def test_concurrent_publish_rejects_second_commit(spark, tmp_path, objects):
    with pytest.raises(OSError, match="another job"), ReleaseStore(
        spark, tmp_path
    ).drafting(1):
        ReleaseStore(spark, tmp_path).publish(1, objects(a="first"))
    assert_release(spark, tmp_path, 1, a="first")


def test_failed_export_leaves_current_version_unchanged(spark, tmp_path, objects):
    def read_current_version() -> dict[str, str]:
        root = Path(VersionedOutput(Folder(spark, tmp_path)).current().path)
        return {file.name: file.read_text() for file in root.iterdir()}

    export_site_version(objects(a="1", b="1"), Folder(spark, tmp_path))
    with pytest.raises(PySparkException):
        export_site_version(
            objects(a="2", **{"../b": "2"}).coalesce(1), Folder(spark, tmp_path)
        )
    assert read_current_version() == {"a": "1", "b": "1"}
    export_site_version(objects(a="2"), Folder(spark, tmp_path))
    assert read_current_version() == {"a": "2"}
