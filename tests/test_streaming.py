"""Check that streaming results are unaffected by micro-batch boundaries or worst-case crashes."""

import pickle
import random
from collections import defaultdict

import pytest

from pagetide.operators.pages import staged_objects
from pagetide.plans import site
from pagetide.plans.ingest import Ingester
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import STAGED_FILES, TABLES
from pagetide.sources.inputs import read_table, stream_folder
from pagetide.sources.stores import LogStore, open_object_store
from pagetide.streaming import counts, requests
from pagetide.streaming.requests import ingest_requests as ingest
from pagetide.streaming.runner import Checkpoint, await_streams
from tests import awkward, brute_force
from tests.helpers import (
    assert_rows_equal,
    truncate_to_hour,
    read_records,
    collect_rows,
    stop,
    write_table,
)

ERROR_LOG_PREFIX = "[ERROR] Failed to process message: "


def read_deliveries(data_dir: str, *, valid: bool) -> list[tuple[dict, tuple | str]]:
    messages = read_records(data_dir, "alert_messages")
    parsed = [
        (message, brute_force.parse_alert(message["payload"])) for message in messages
    ]
    return [
        (message, alert)
        for message, alert in parsed
        if isinstance(alert, tuple) == valid
    ]


def format_log_line(message: dict, alert: tuple, separator: str) -> str:
    timestamp = message["published_at"].isoformat(timespec="microseconds")
    fields = "country={}, file={}, remote_addr={}".format(*alert)
    return f"[{timestamp}] FORBIDDEN REQUEST {separator} {fields}"


def expected_log_lines(data_dir: str) -> list[tuple]:
    return [
        (format_log_line(*delivery, "—"),)
        for delivery in read_deliveries(data_dir, valid=True)
    ]


def expected_hourly_counts(data_dir: str) -> list[tuple]:
    groups = defaultdict(dict)
    for message, alert in read_deliveries(data_dir, valid=True):
        hour = truncate_to_hour(message["published_at"])
        groups[hour, alert[0]][message["message_id"]] = message["published_at"]
    return [
        (*key, len(timestamps), max(timestamps.values()))
        for key, timestamps in groups.items()
    ]


@pytest.mark.queries("reconcile_forbidden_requests")
def test_reconciliation_reports_count_mismatches_between_alerts_and_logs(
    results, data_dir
):
    ids_by_key = defaultdict(lambda: (set(), set(), set()))
    for source_index, table in enumerate(["request_log", "error_log"]):
        for row in read_records(data_dir, table):
            if row.get("is_banned") == 1 or row.get("error_code") == 403:
                ids_by_key[row["created_at"].date(), row["requested_file"]][
                    source_index
                ].add(row["id"])
    for message, (_, path, _) in read_deliveries(data_dir, valid=True):
        if path.startswith("/"):
            ids_by_key[message["published_at"].date(), path][2].add(
                message["message_id"]
            )
    source_counts = [(*key, *map(len, id_sets)) for key, id_sets in ids_by_key.items()]
    expected = [row for row in source_counts if len(set(row[2:])) > 1]
    assert_rows_equal(results["reconcile_forbidden_requests"], expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream an edge-case table to a job in two shuffled batches, simulating a crash in between.

    The crash occurs after the first batch's output is written but before the checkpoint commit,
    so the second run replays the first batch.
    """

    def run_with_replay(table: str, start_job) -> None:
        rows = random.Random(0).sample(
            awkward.TABLES[table], len(awkward.TABLES[table])
        )
        input_dir = tmp_path / "inbox"
        checkpoint_dir = tmp_path / "checkpoint"
        for batch_index in range(2):
            for commit in list(checkpoint_dir.rglob("commits/*")):
                commit.unlink()
            write_table(
                input_dir / f"{batch_index}.parquet",
                rows[batch_index::2],
                TABLES[table],
            )
            stream_df = stream_folder(spark, str(input_dir), TABLES[table])
            queries = start_job(stream_df, Checkpoint(str(checkpoint_dir)))
            await_streams(*(queries if isinstance(queries, list) else [queries]))

    return run_with_replay


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_page_uploaded_between_micro_batches_is_served(spark, out, tmp_path):
    log_store = LogStore(spark, out)
    object_store = open_object_store(spark, f"{out}-objects")
    schema = TABLES["raw_requests"]
    input_dir = tmp_path / "inbox"
    write_table(
        input_dir / "1.parquet", [awkward.make_raw_request(1, "/new.html")], schema
    )
    ingester = Ingester(log_store, object_store.read, outputs=("responses",))
    checkpoint = Checkpoint(f"{out}-progress", interval="100 milliseconds")
    query = ingest(stream_folder(spark, str(input_dir), schema), ingester, checkpoint)
    try:
        query.processAllAvailable()
        site.upload(
            create_local_df(spark, [("new.html", awkward.at(0), "")], STAGED_FILES),
            object_store,
        )
        write_table(
            tmp_path / "2.parquet", [awkward.make_raw_request(2, "/new.html")], schema
        )
        (input_dir / "2.parquet").hardlink_to(tmp_path / "2.parquet")
        query.processAllAvailable()
        assert "Arrow" not in query._jsq.explainInternal(False)
    finally:
        query.stop()
    assert_rows_equal(
        log_store.responses.read().select("request_id", "http_status"),
        [(1, 404), (2, 200)],
    )


def test_late_request_uses_page_version_as_of_event_time(
    spark, out, awkward_dir, tmp_path
):
    versions = [("new.html", awkward.at(10), "é"), ("new.html", awkward.at(20), "")]
    uploads_df = staged_objects(create_local_df(spark, versions, STAGED_FILES))
    log_store = LogStore(spark, out)
    objects_df = read_table(spark, awkward_dir, "site_objects")
    request_rows = [
        awkward.make_raw_request(second, "/new.html", second=second)
        for second in (25, 10, 9)
    ]
    write_table(tmp_path / "inbox" / "1.parquet", request_rows, TABLES["raw_requests"])
    raw_df = stream_folder(spark, str(tmp_path / "inbox"), TABLES["raw_requests"])
    ingester = Ingester(
        log_store, objects_df, outputs=("responses",), uploads=lambda: uploads_df
    )
    await_streams(ingest(raw_df, ingester, Checkpoint(f"{out}-progress")))
    expected = [
        (25, 200, "uploaded", 0),
        (10, 200, "uploaded", 2),
        (9, 404, None, None),
    ]
    assert_rows_equal(log_store.responses.read().drop("received_at"), expected)


def test_stream_with_trigger_interval_keeps_running(spark, out, tmp_path):
    schema = TABLES["request_log"]
    table = counts.open_traffic_table(spark, out)
    input_dir = tmp_path / "in"
    write_table(input_dir / "1.parquet", [awkward.make_log_row(1, "arden")], schema)
    checkpoint = Checkpoint(f"{out}-progress", interval="100 milliseconds")
    query = counts.count_traffic(
        stream_folder(spark, str(input_dir), schema), table, checkpoint
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path / "2.parquet", [awkward.make_log_row(2, "Arden")], schema)
        (input_dir / "2.parquet").hardlink_to(tmp_path / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert ("country", "arden", "Arden", 2, 0, 2) in collect_rows(table.read())


def test_late_request_with_lower_id_updates_lookup(spark, out, tmp_path):
    schema = TABLES["raw_requests"]
    table = requests.open_live_lookup_table(spark, out)
    for request_id, country in [(5, "Arden"), (1, "Brill"), (3, "Calder")]:
        request = awkward.make_raw_request(request_id, country=country)
        write_table(tmp_path / "inbox" / f"{request_id}.parquet", [request], schema)
        raw_df = stream_folder(spark, str(tmp_path / "inbox"), schema)
        await_streams(
            requests.update_lookup(raw_df, table, Checkpoint(f"{out}-progress"))
        )
    assert_rows_equal(table.read(), [("192.0.2.1", "Brill", 1)])


def test_link_counts_use_last_uploaded_page_version(spark, out, tmp_path):
    link_counts = counts.LinkCounts(spark, out)
    input_dir = tmp_path / "inbox"
    for version, targets in enumerate([(1, 2, 2), (2, 3)]):
        upload = ("0.html", awkward.at(-version), awkward.make_anchor_tags(*targets))
        write_table(input_dir / f"{version}.parquet", [upload], STAGED_FILES)
        uploads_df = stream_folder(spark, str(input_dir), STAGED_FILES)
        await_streams(link_counts.follow(uploads_df, Checkpoint(f"{out}-progress")))
    assert_rows_equal(link_counts.read(), [("2.html", 1), ("3.html", 1)])
