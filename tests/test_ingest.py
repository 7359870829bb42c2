"""Test request classification, ingestion and request log migration."""

import json
from dataclasses import replace

import pytest

from pagetide import servers
from pagetide.operators.addresses import with_country
from pagetide.operators.requests import classify, parse
from pagetide.plans import migration
from pagetide.plans.chain import report_traffic
from pagetide.plans.ingest import Ingester, replay_decisions, count_stored_rows
from pagetide.queries import requests as queries
from pagetide.queries.shared_sql import PARSED_CTE
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import BACKENDS, LOG_WIDTHS, RAW_REQUESTS, REQUEST_LOG
from pagetide.sources.inputs import read_table
from pagetide.sources.stores import LogStore
from tests import awkward, brute_force
from tests.awkward import make_log_row, make_raw_request
from tests.helpers import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    read_records,
    collect_rows,
    run_sql,
    stop,
)


@pytest.fixture
def objects(spark, awkward_dir):
    return read_table(spark, awkward_dir, "site_objects")


@pytest.fixture
def raw(spark):
    return lambda *rows: create_local_df(spark, rows, RAW_REQUESTS)


@pytest.fixture
def store(spark, tmp_path):
    return LogStore(spark, tmp_path)


@pytest.mark.parametrize(
    ("server", "statuses"),
    [
        ("standard", [200, 404, 501, 403, 403, 404, 400, 500, 200]),
        ("function", [200, 404, 501, 400, 400, 404, 400, 500, 500]),
        ("balanced", [200, 404, 501, 403, 200, 404, 400, 500, 200]),
        ("cluster", [200, 404, 501, 403, 200, 200, 400, 500, 200]),
    ],
)
def test_first_matching_rule_determines_status(raw, objects, server, statuses):
    requests_df = raw(
        make_raw_request(0),
        make_raw_request(1, "/nothere.html"),
        make_raw_request(2, method="POST", country="Iran"),
        make_raw_request(3, country="Iran"),
        make_raw_request(4, "/health", country="Iran"),
        make_raw_request(5, "/healthz"),
        make_raw_request(6, "/", fault="down"),
        make_raw_request(7, "/nothere.html", fault="down"),
        make_raw_request(8, "/photo.png"),
    )
    server_config = servers.SERVERS[server]
    classified_df = classify(parse(requests_df, server_config), objects, server_config)
    assert_rows_equal(
        classified_df.select("request_id", "http_status"), enumerate(statuses)
    )


def test_banned_countries_and_prefix_are_configurable(raw, objects):
    server_config = replace(
        servers.STANDARD_SERVER, banned_countries=("Arden",), prefix="site2"
    )
    requests_df = raw(
        make_raw_request(0, country="Arden"),
        make_raw_request(1, "/1.html", country="Iran"),
        make_raw_request(2),
    )
    classified_df = classify(
        parse(requests_df, server_config), objects, server_config
    ).select("request_id", "reason")
    assert_rows_equal(classified_df, enumerate(["banned", "ok", "not_found"]))


@pytest.mark.queries("classify_function_requests")
def test_serverless_handler_classifies_requests(results, data_dir):
    bodies = {
        row["object_name"]: row["body"]
        for row in read_records(data_dir, "site_objects")
    }
    expected = []
    for row in run_sql(data_dir, f"WITH {PARSED_CTE} FROM parsed").to_pylist():
        name = brute_force.decode_file_name(row["url_path"])
        rules = [
            (row["http_method"] != "GET", 501, "method"),
            (row["is_banned"], 400, "banned"),
            (not name, 400, "no_name"),
            (row["storage_error"] is not None, 500, "storage"),
            (f"site/{name}" not in bodies, 404, "not_found"),
            (bodies.get(f"site/{name}") is None, 500, "storage"),
            (True, 200, "ok"),
        ]
        expected.append(
            (row["request_id"], name, *next(rule[1:] for rule in rules if rule[0]))
        )
    assert_rows_equal(results["classify_function_requests"], expected)


def test_audit_records_contain_only_fields_for_their_event_type(
    spark, raw, objects, store, tmp_path
):
    requests_df = raw(
        make_raw_request(1, method="PUT"),
        make_raw_request(2, "/a/1.html", country="Cuba", client_IP="10.0.0.9"),
        make_raw_request(3, fault="down"),
        make_raw_request(4, "/9.html"),
        make_raw_request(5, "/health", country="Cuba"),
    )
    backends_df = create_local_df(spark, awkward.BACKENDS, BACKENDS)
    for _ in range(2):
        replay_decisions(
            requests_df, objects, servers.BALANCED_SERVER, store, backends_df
        )
    lines = [
        line
        for file in tmp_path.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    events = sorted(map(json.loads, lines), key=lambda event: event["request_id"])
    common_keys = {
        "request_id",
        "received_at",
        "http_status",
        "event",
        "severity",
        "zone",
    }
    assert [
        {key: event[key] for key in event.keys() - common_keys} for event in events
    ] == [
        {"method": "PUT", "path": "/0.html"},
        {"country": "Cuba", "path": "/a/1.html", "remote_addr": "192.0.2.1"},
        {"error": "down"},
        {"file_path": "site/9.html"},
    ]
    assert {event["zone"] for event in events} == {"a"}
    assert [json.loads(row[2]) for row in collect_rows(store.alerts.read())] == [
        {"country": "Cuba", "file_requested": "/a/1.html", "remote_addr": "192.0.2.1"}
    ]


def test_serverless_handler_alerts_include_file_name(raw, objects, store):
    requests = [
        make_raw_request(1, "/?file=a+b", country="Cuba"),
        make_raw_request(2, "/", country="Cuba"),
    ]
    replay_decisions(
        raw(*requests, make_raw_request(3, "/9.html")),
        objects,
        servers.FUNCTION_SERVER,
        store,
    )
    alerts = [json.loads(row[2]) for row in sorted(collect_rows(store.alerts.read()))]
    assert [alert["file_requested"] for alert in alerts] == ["a b", "(none)"]
    assert_rows_equal(store.audit.read().select("severity"), [("ERROR",)] * 3)


@pytest.mark.parametrize(
    ("query", "offered", "history"),
    [
        ("append_request_rows", queries.ROUTE_REQUESTS_SQL, "request_log"),
        ("append_error_rows", queries.ROUTE_ERRORS_SQL, "error_log"),
    ],
    ids=["requests", "errors"],
)
@pytest.mark.queries("append_request_rows", "append_error_rows")
def test_rows_within_length_limits_are_appended_with_new_ids(
    results, data_dir, query, offered, history
):
    appended = results[query].sort_by("request_id")
    expected = [
        row.values()
        for row in run_sql(data_dir, offered).to_pylist()
        if all(
            len(row.get(column, "")) <= width for column, width in LOG_WIDTHS.items()
        )
    ]
    assert_rows_equal(appended.drop_columns("id"), expected)
    ids = (
        sorted(row["id"] for row in read_records(data_dir, history))
        + appended["id"].to_pylist()
    )
    assert ids == sorted(set(ids))


def test_quarantine_stores_full_record_and_rejection_reason(raw, objects, store):
    path = "/" + "x" * 512
    Ingester(store, objects).ingest(
        raw(make_raw_request(1, path, country="Iran", gender="g" * 21))
    )
    quarantined = {row["table_name"]: row for row in store.quarantine.read().collect()}
    length_error = "requested_file has 513 characters, at most 512 fit"
    assert quarantined["errors"].reason == length_error
    assert (
        quarantined["requests"].reason
        == f"gender has 21 characters, at most 20 fit; {length_error}"
    )
    assert json.loads(quarantined["requests"].record)["requested_file"] == path


def test_ingest_is_idempotent_across_overlapping_and_failed_runs(
    raw, objects, store, awkward_dir, monkeypatch
):
    Ingester(store, objects).ingest(raw(*awkward.RAW_REQUESTS[:40]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(store.errors, "append_missing", stop)
        Ingester(store, objects).ingest(raw(*awkward.RAW_REQUESTS[20:]))
    Ingester(store, objects).ingest(raw(*awkward.RAW_REQUESTS[20:]))
    inserted_counts = Ingester(store, objects).ingest(raw(*awkward.RAW_REQUESTS))

    assert not any(inserted_counts.values())
    assert_matches_sql(
        count_stored_rows(store), awkward_dir, queries.INGEST_REQUESTS_SQL
    )
    for log_df in (store.requests.read(), store.errors.read()):
        assert log_df.select("id").distinct().count() == log_df.count()


@pytest.fixture
def history(spark):
    rows = [
        make_log_row(1, "Arden", "10.0.0.1"),
        make_log_row(2, "", ""),
        make_log_row(3, "Arden", "10.0.0.1"),
    ]
    return create_local_df(spark, rows, REQUEST_LOG)


def test_interrupted_migration_resumes_without_data_loss(
    store, history, tmp_path, monkeypatch
):
    expected_report = collect_rows(report_traffic(store.start_from(requests=history)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(store.normalized_requests, "append", stop)
        migration.migrate(store)
    assert not store.is_migrated

    assert migration.migrate(store)
    assert "country" not in store.requests.read().columns
    assert_rows_equal(
        with_country(store.requests.read(), store.ip_country.read()),
        collect_rows(history),
    )
    assert_rows_equal(
        migration.count_table_rows(store), [("requests", 3), ("ip_country", 2)]
    )
    assert_rows_equal(report_traffic(store), expected_report)

    mtimes_before = get_file_mtimes(tmp_path)
    assert not migration.migrate(store)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_addresses_is_idempotent(store, history):
    assert migration.merge_addresses(store, history) == 2
    assert migration.merge_addresses(store, history) == 0


def test_migrated_store_ingests_new_requests(raw, objects, store, history):
    migration.migrate(store.start_from(requests=history))
    new_requests = [
        make_raw_request(n, country="Brill", client_IP=f"10.0.0.{n}") for n in (1, 2)
    ]
    Ingester(store, objects).ingest(raw(*new_requests))
    log_df = with_country(store.requests.read(), store.ip_country.read())
    assert_rows_equal(
        log_df.filter("id > 3").select("id", "country"), [(4, "Arden"), (5, "Brill")]
    )


def test_migrated_log_is_detected_from_schema(store, history):
    migrated_df = history.drop("country")
    lookup_df = history.select("client_ip", "country").distinct()
    with pytest.raises(ValueError, match="lookup"):
        store.start_from(requests=migrated_df)
    assert not migration.migrate(
        store.start_from(requests=migrated_df, ip_country=lookup_df)
    )
