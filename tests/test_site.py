"""Tests for reading, uploading and generating site files."""

import math
import os
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from pagetide.operators import corpus, pages
from pagetide.plans import site
from pagetide.queries.pages import generate_corpus
from pagetide.runtime.folders import Folder
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import SITE_OBJECTS
from pagetide.sources import buckets, files
from pagetide.sources.inputs import read_table
from pagetide.sources.stores import open_object_store
from tests import awkward
from tests.helpers import assert_rows_equal, read_records, collect_rows

OBJECT_BODIES = {
    name: body for name, _, _, body in awkward.SITE_OBJECTS if not name.endswith("/")
}
ALL_PAGE_NUMBERS = [0, 1, 2, 5, 6, 10, 11, 12, 10**30 - 1]


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    """Write the edge-case objects to a temp directory, using invalid UTF-8 for null bodies."""
    root = tmp_path_factory.mktemp("a tree%20")
    for name, body in OBJECT_BODIES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"\xff" if body is None else body.encode())
    return str(root)


def collect_bodies(objects_df) -> dict:
    return dict(collect_rows(objects_df.select("object_name", "body")))


def test_folder_read_skips_subfolders_and_includes_empty_and_hidden_files(spark, tree):
    expected = {
        name.removeprefix("site/"): body
        for name, body in OBJECT_BODIES.items()
        if os.path.dirname(name) == "site" and name.endswith(".html")
    }
    assert collect_bodies(files.read_html_files(spark, f"{tree}/site")) == expected


def test_recursive_read_includes_nested_files_under_prefix(spark, tree):
    expected = {
        n: b
        for n, b in OBJECT_BODIES.items()
        if n.startswith("site/") and n.endswith(".html")
    }
    assert (
        collect_bodies(files.read_html_files(spark, tree, "site", recursive=True))
        == expected
    )
    assert (
        collect_bodies(files.read_html_files(spark, tree, "nothing", recursive=True))
        == {}
    )


@pytest.mark.parametrize(
    ("num_files", "numbers"),
    [(0, []), (6, [0, 1, 2, 5]), (11, [0, 1, 2, 5, 6, 10]), (None, ALL_PAGE_NUMBERS)],
)
def test_num_files_is_exclusive_page_number_limit(
    spark, tree, awkward_dir, num_files, numbers
):
    pages_df = pages.numbered_pages(
        files.read_numbered_files(spark, tree, "site", num_files)
    )
    assert_rows_equal(
        pages_df, [(f"{n}.html", OBJECT_BODIES[f"site/{n}.html"]) for n in numbers]
    )
    objects_df = read_table(spark, awkward_dir, "site_objects")
    assert_rows_equal(
        pages.numbered_pages(objects_df, num_files=num_files), collect_rows(pages_df)
    )


def test_page_numbers_can_exceed_64_bits(spark, awkward_dir):
    objects_df = read_table(spark, awkward_dir, "site_objects")
    assert (
        pages.numbered_pages(objects_df, num_files=10**30 - 1).count()
        == len(ALL_PAGE_NUMBERS) - 1
    )
    assert pages.numbered_pages(objects_df, num_files=10**30).count() == len(
        ALL_PAGE_NUMBERS
    )


def test_only_numbered_reader_skips_unreadable_files(spark, tmp_path):
    (tmp_path / "0.html").write_text("fine")
    (tmp_path / "1.html").symlink_to(tmp_path / "gone")
    skipped = spark.sparkContext.accumulator(0)
    objects_df = files.read_numbered_files(spark, str(tmp_path), skipped=skipped)
    assert collect_bodies(objects_df) == {"0.html": "fine"} and skipped.value == 1
    with pytest.raises(PySparkException, match="1.html"):
        files.read_html_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("read", [files.read_html_files, files.read_numbered_files])
def test_missing_root_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        read(spark, str(tmp_path / "mistyped"))


def test_retries_transient_errors_and_raises_persistent_errors(monkeypatch):
    monkeypatch.setattr(buckets, "RETRY_PAUSES", (0, 0))

    def make_flaky_reader(failures: int):
        return Mock(side_effect=[*[OSError("slow down")] * failures, b"page"])

    assert buckets.call_with_retries(make_flaky_reader(failures=2), "0.html") == b"page"
    with pytest.raises(OSError, match="slow down"):
        buckets.call_with_retries(make_flaky_reader(failures=3), "0.html")


def test_tasks_receive_hadoop_qualified_paths(spark, tree):
    working_dir = Folder(spark, ".").qualified_path().removeprefix("file:")
    rel_path = os.path.relpath(tree, working_dir)
    assert Folder(spark, rel_path).qualified_path() == f"file:{tree}"
    assert collect_bodies(files.read_html_files(spark, rel_path)) == {
        "1.html": OBJECT_BODIES["1.html"]
    }


def test_write_files_preserves_body_bytes(spark, awkward_dir, tmp_path):
    objects_df = read_table(spark, awkward_dir, "site_objects")
    assert files.write_files(objects_df, f"file:{tmp_path}") == len(OBJECT_BODIES)
    for name, body in OBJECT_BODIES.items():
        assert (tmp_path / name).read_bytes() == (body or "").encode()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    objects_df = create_local_df(
        spark, [awkward.stored("../out.html", "x")], SITE_OBJECTS
    )
    with pytest.raises(PySparkException, match="could lead out"):
        files.write_files(objects_df, str(tmp_path / "inside"))
    assert not (tmp_path / "out.html").exists()


@pytest.mark.parametrize("sources", [{}, {"folder": "a", "bucket": "b"}])
def test_site_requires_exactly_one_source(sources):
    with pytest.raises(ValueError, match="exactly one source"):
        site.Site(**sources)


def test_file_and_table_sources_return_same_results(spark, tree, awkward_dir):
    table = site.Site(table=read_table(spark, awkward_dir, "site_objects"))
    bucket = site.Site(bucket=tree)
    folder = site.Site(folder=f"{tree}/site")
    for job, source in [
        (site.most_linked_pages, folder),
        (site.most_frequent_bigrams, bucket),
    ]:
        assert_rows_equal(job(spark, source, 12), collect_rows(job(spark, table, 12)))
    from_files, from_table = (
        site.analyze_links(spark, s, 0.5, 0.05) for s in (bucket, table)
    )
    assert from_files.pagerank.page_count == from_table.pagerank.page_count == 17
    assert_rows_equal(from_files.report(), collect_rows(from_table.report()))


def test_folder_upload_is_idempotent(spark, awkward_dir, tmp_path):
    for name, text in {"0.html": "new", "99.html": "", "notes.txt": "no page"}.items():
        (tmp_path / name).write_text(text)
    store = open_object_store(spark, tmp_path / "store")
    store.initialize(read_table(spark, awkward_dir, "site_objects"))
    expected = collect_bodies(store.read()) | {"site/0.html": "new", "site/99.html": ""}
    for _ in range(2):
        assert site.upload(files.read_staged_files(spark, str(tmp_path)), store) == 2
        assert_rows_equal(store.read().select("object_name", "body"), expected.items())


def test_non_utf8_file_aborts_entire_upload(spark, tree, tmp_path):
    store = open_object_store(spark, tmp_path)
    with pytest.raises(PySparkException, match="not UTF-8 text: 4.html"):
        site.upload(files.read_staged_files(spark, f"{tree}/site"), store)
    assert store.read().isEmpty()


def test_generated_links_are_uniformly_distributed(spark, sample_dir):
    n = len(read_records(sample_dir, "site_objects"))
    names, counts, means = zip(
        *collect_rows(generate_corpus(spark, sample_dir)), strict=True
    )
    assert sorted(names) == sorted(f"{number}.html" for number in range(n))
    assert 1 <= min(counts) <= 3 and 247 <= max(counts) <= 249
    assert sum(counts) / n == pytest.approx(125, abs=400 / math.sqrt(n))
    mean_target = sum(c * m for c, m in zip(counts, means, strict=True)) / sum(counts)
    assert mean_target == pytest.approx((n - 1) / 2, abs=2 * n / math.sqrt(sum(counts)))


def test_site_generation_is_deterministic_for_same_seed(spark):
    first, same_seed, other_seed = (
        collect_rows(corpus.generate_pages(spark, 30, 5, seed)) for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert {body.count("<a HREF") for _, body in first} == {1, 2, 3, 4}
