"""End-to-end tests that run jobs through the CLI."""

import uuid

import pytest

from pagetide.cli import main
from pagetide.queries.logs import BANNED_COUNT_SQL
from pagetide.sources.bucketed import BucketedLog
from pagetide.sources.inputs import read_table
from pagetide.sources.releases import ReleaseStore
from pagetide.sources.stores import LogStore, to_stored_log
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_records,
    collect_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run_job(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_job


def test_analysis_command_requires_source(run):
    with pytest.raises(SystemExit):
        run("link-report")


def test_query_result_is_saved_as_parquet(spark, run, awkward_dir, tmp_path):
    run("query", "banned_count", "--data", awkward_dir, "--save", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), awkward_dir, BANNED_COUNT_SQL
    )


def test_generated_site_round_trips_through_export_and_upload(spark, run, tmp_path):
    source_dir = tmp_path / "first"
    export_dir = tmp_path / "files"
    target_dir = tmp_path / "second"
    run("generate", "--objects", source_dir, "--pages", 12, "--link-limit", 9)
    assert "wrote 12 files" in run(
        "export", "--objects", source_dir, "--out", export_dir
    )
    run(
        "upload",
        "--source",
        export_dir / "site",
        "--objects",
        target_dir,
        "--prefix",
        "copy",
    )
    run("top-links", "--bucket", export_dir, "--save", tmp_path / "a")
    run(
        "top-links",
        "--objects",
        target_dir,
        "--prefix",
        "copy",
        "--save",
        tmp_path / "b",
    )
    top_links = collect_rows(spark.read.parquet(f"{tmp_path}/a"))
    assert len(top_links) == 10
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/b"), top_links)


def test_report_runs_on_imported_logs(run, awkward_dir, tmp_path):
    run("adopt", "--data", awkward_dir, "--logs", tmp_path)
    assert "unsuccessful" in run("report", "--logs", tmp_path)


def test_large_result_is_printed_without_truncation(run, sample_dir):
    output_lines = run("query", "ip_features", "--data", sample_dir).splitlines()
    log = read_records(sample_dir, "request_log")
    assert (
        len(output_lines) - 1
        == sum(bool(row["client_ip"] and row["country"]) for row in log)
        > 1000
    )


def test_ingestion_into_catalog_tables_is_idempotent(spark, run, awkward_dir, tmp_path):
    database = f"logs_{uuid.uuid4().hex}"
    path_args = ["--data", awkward_dir, "--logs", tmp_path]
    row_counts = []
    for _ in range(2):
        run("create-tables", *path_args, "--database", database)
        row_counts.append(spark.table(f"{database}.requests").count())
        run("ingest-batch", *path_args, "--as-database", database)
        row_counts.append(spark.table(f"{database}.requests").count())
    assert (
        len(read_records(awkward_dir, "request_log")) == row_counts[0] < row_counts[1]
    )
    assert row_counts[1] == row_counts[2] == row_counts[3]
    run("migrate", "--logs", tmp_path, "--as-database", database)
    from_clause = f"FROM {database}.requests_normalized JOIN {database}.ip_country USING (client_ip)"
    assert spark.sql(f"SELECT country {from_clause}").count() == row_counts[3]


def test_exported_edition_can_be_fetched_by_number_and_released(spark, run, tmp_path):
    run("generate", "--objects", tmp_path / "objects", "--pages", 6, "--link-limit", 4)
    output = run(
        "export", "--objects", tmp_path / "objects", "--out", tmp_path, "--edition"
    )
    edition_dir = output.removeprefix("now serving ").strip()
    bigram_args = ["top-bigrams", "--bucket", edition_dir, "--num-files", 9]
    assert run(*bigram_args, "--unlisted") == run(*bigram_args)
    release_args = [
        "release",
        "--source",
        f"{edition_dir}/site",
        "--out",
        tmp_path / "store",
        "--release",
        1,
    ]
    assert "now current" in run(*release_args) and "before" in run(*release_args)
    assert ReleaseStore(spark, tmp_path / "store").read().count() == 6


def test_log_store_is_compacted_and_bucketed(spark, run, awkward_dir, tmp_path):
    store = LogStore(spark, tmp_path)
    log_df = to_stored_log(read_table(spark, awkward_dir, "request_log"))
    for predicate in ("id < 20", "id >= 20"):
        store.requests.append(log_df.filter(predicate))
    assert len(run("compact", "--logs", tmp_path).splitlines()) == 4
    run("migrate", "--logs", tmp_path, "--buckets", 3)
    assert (
        BucketedLog(store.folder / "bucketed").denormalized().count() == log_df.count()
    )


def test_purge_list_includes_only_changed_pages(run, tmp_path):
    source_dir = tmp_path / "staged"
    store_dir = tmp_path / "releases"
    source_dir.mkdir()
    for release_id in (1, 2):
        (source_dir / "same.html").write_text("as ever")
        (source_dir / "news.html").write_text(f"issue {release_id}")
        run(
            "release",
            "--source",
            source_dir,
            "--out",
            store_dir,
            "--release",
            release_id,
        )
    output = run("purge-list", "--out", store_dir, "--release", 1)
    assert "site/news.html" in output and "same.html" not in output
