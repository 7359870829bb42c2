"""Tests for bulk file listing, reads and writes, using fakes of slow and faulty object stores."""

import os
import sys
import time
from bisect import bisect_right
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from pagetide.operators.pages import fetch_outcomes
from pagetide.sources import buckets, files, listing
from pagetide.sources.buckets import Bucket, MountedBucket, S3Bucket
from tests.helpers import assert_rows_equal

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakePaginatedS3Client:
    """Fake S3 client that returns listings in pages of up to three entries."""

    def __init__(self, keys):
        self.keys = sorted(f"root/{key}" for key in keys)
        self.calls = 0

    def list_objects_v2(self, **request) -> dict:
        self.calls += 1
        prefix, page = request["Prefix"], {}
        start = bisect_right(self.keys, max(request.get("StartAfter", ""), prefix[:-1]))
        for index in range(request.get("ContinuationToken", start), len(self.keys)):
            if (key := self.keys[index]).startswith(prefix):
                name, delimiter, _ = key.removeprefix(prefix).partition("/")
                if len(page) == 3 and prefix + name + delimiter not in page:
                    return self.page_of(page) | {
                        "IsTruncated": True,
                        "NextContinuationToken": index,
                    }
                page[prefix + name + delimiter] = delimiter
        return self.page_of(page) | {"IsTruncated": False}

    @staticmethod
    def page_of(page: dict) -> dict:
        return {
            "Contents": [
                {"Key": key} for key, delimiter in page.items() if not delimiter
            ],
            "CommonPrefixes": [
                {"Prefix": key} for key, delimiter in page.items() if delimiter
            ],
        }


class SlowBucket(MountedBucket):
    """Bucket with added latency. Reads return the PID and start/end times; writes store them."""

    def read(self, name: str) -> bytes:
        start_time = time.monotonic()
        time.sleep(0.05)
        return f"{os.getpid()} {start_time} {time.monotonic()}".encode()

    def write(self, name: str, content) -> None:
        super().write(name, self.read(name))

    def entries(self, *key_range):
        raise PermissionError("listing is forbidden")


class FaultyBucket(MountedBucket):
    def read(self, name: str) -> bytes:
        if name == "2.html":
            raise OSError("the disk is damaged")
        return super().read(name)


def get_peak_concurrency(spans: list[str]) -> int:
    """Return the maximum number of concurrent calls within a single process."""
    calls = [tuple(map(float, span.split())) for span in spans]
    return max(
        sum(p == pid and a <= start < b for p, a, b in calls) for pid, start, _ in calls
    )


def list_with_range_counts(bucket: Bucket, prefix: str) -> tuple[list[str], list[int]]:
    """Return the sorted object names under a prefix and the number of key ranges per job."""
    names, range_counts, ranges = (
        [],
        [],
        [{"name": prefix, "after": "", "last": None, "is_final": False}],
    )
    while ranges:
        range_counts.append(len(ranges))
        entries = [
            entry
            for key_range in ranges
            for entry in listing.list_range(bucket, True, **key_range)
        ]
        names += [entry["name"] for entry in entries if "after" not in entry]
        ranges = [entry for entry in entries if "after" in entry]
    return sorted(names), range_counts


@settings(deadline=None)
@given(st.sets(st.text("01_./é🙂", max_size=5), max_size=60), st.integers(1, 6))
def test_key_ranges_cover_each_object_exactly_once(names, page_size):
    keys = [f"site/{name}" for name in names]
    client = FakePaginatedS3Client([*keys, "site2/outside", "site"])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(listing, "PAGE_NAMES", page_size)
        actual, _ = list_with_range_counts(
            S3Bucket("s3://bucket/root", lambda: client), "site/"
        )
    assert actual == sorted(key for key in keys if not key.endswith("/"))


def test_flat_bucket_is_listed_by_many_tasks_in_few_jobs(monkeypatch):
    monkeypatch.setattr(listing, "PAGE_NAMES", 150)
    client = FakePaginatedS3Client(
        keys := [f"{number}.html" for number in range(30_000)]
    )
    names, range_counts = list_with_range_counts(
        S3Bucket("s3://bucket/root", lambda: client), ""
    )
    assert names == sorted(keys)
    assert (
        len(range_counts) <= 6
        and max(range_counts) > 100
        and client.calls < 1.3 * len(keys) / 3
    )


def test_large_mounted_directory_is_split_into_ranges_once(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "PAGE_NAMES", 63)
    for number in range(600):
        (tmp_path / f"{number}.html").touch()
    names, range_counts = list_with_range_counts(MountedBucket(f"file:{tmp_path}"), "")
    assert names == sorted(os.listdir(tmp_path)) and range_counts == [
        1,
        listing.SCANS_PER_FOLDER,
    ]


@pytest.mark.parametrize("kind", ["mounted", "arrow", "s3"])
def test_list_files_paginates_on_executors(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(listing, "PAGE_NAMES", 2)
    names = [*(f"site/{n}.html" for n in range(4)), "site/old/_ 1%.html"]
    (tmp_path / "site" / "old").mkdir(parents=True)
    for name in names:
        (tmp_path / name).touch()
    bucket = {
        "mounted": MountedBucket(f"file:{tmp_path}"),
        "arrow": Bucket(tmp_path.as_uri()),
        "s3": S3Bucket(
            "s3://bucket/root",
            lambda: TaskContext.get() and FakePaginatedS3Client(names),
        ),
    }[kind]
    cases = [
        ("site/", True, names),
        ("site/", False, names[:4]),
        ("nothing/", True, []),
    ]
    for prefix, recursive, expected in cases:
        files_df, count = listing.list_files(spark, bucket, prefix, recursive)
        assert_rows_equal(files_df, zip(expected))
        assert count == len(expected)


def test_numbered_files_are_read_concurrently_without_listing(spark, tmp_path):
    num_files = 12 * spark.sparkContext.defaultParallelism
    bucket = SlowBucket(f"file:{tmp_path}")
    rows = files.read_numbered_files(
        spark, bucket, "", num_files, listed=False, threads=4
    ).collect()
    assert (
        len(rows) == num_files and get_peak_concurrency([row.body for row in rows]) == 4
    )


def test_files_are_written_concurrently(spark, tmp_path):
    name_col = col("id").cast("string").alias("object_name")
    objects_df = spark.range(24, numPartitions=2).select(
        name_col, lit("").alias("body")
    )
    assert (
        files.write_files(objects_df, SlowBucket(f"file:{tmp_path}"), threads=4) == 24
    )
    assert get_peak_concurrency(list(map(Path.read_text, tmp_path.iterdir()))) == 4


def test_map_concurrently_limits_buffered_results():
    items = iter(range(1000))
    assert (
        next(buckets.map_concurrently(str, items, threads=3)) == "0"
        and next(items) == 6
    )


def test_unreadable_files_are_skipped_and_counted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "RETRY_PAUSES", (0,))
    # The last file is deliberately invalid UTF-8.
    for number, content in {0: b"fine", 2: b"", 3: b"", 4: b"\xff"}.items():
        (tmp_path / f"{number}.html").write_bytes(content)
    (tmp_path / "1.html").symlink_to(tmp_path / "1.html")
    bucket = FaultyBucket(f"file:{tmp_path}")
    for use_listing in (True, False):
        skipped = spark.sparkContext.accumulator(0)
        files_df = files.read_numbered_files(
            spark, bucket, "", 9, skipped, listed=use_listing
        )
        assert_rows_equal(
            files_df.select("size_bytes", "body"), [(4, "fine"), (0, ""), (1, None)]
        )
        assert skipped.value == 2
    outcomes = ["read", "unreadable", "unreadable", "empty", "not_text", "absent"]
    actual = fetch_outcomes(files.fetch_by_number(spark, bucket, "", len(outcomes)))
    assert_rows_equal(
        actual.drop("size_bytes"),
        [(f"{n}.html", outcome) for n, outcome in enumerate(outcomes)],
    )
    with pytest.raises(PySparkException, match="1.html|damaged"):
        files.read_html_files(spark, bucket).collect()
    with pytest.raises(FileNotFoundError):
        files.read_numbered_files(
            spark, str(tmp_path / "mistyped"), "", 9, listed=False
        )
