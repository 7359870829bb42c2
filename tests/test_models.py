"""Tests for model accuracy on holdout data and for the jobs that publish the models."""

import json
import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import format_string

from pagetide.ml import evaluation, features, reports
from pagetide.ml.estimates import HoldoutEvaluation
from pagetide.ml.forest import EmptyTrainingSetError
from pagetide.ml.models import COUNTRY_MODEL_SPEC, INCOME_MODEL_SPEC
from pagetide.queries import models
from pagetide.queries.shared_sql import CLASSIFIED_CTE, PARSED_CTE
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import LOG_WIDTHS, REQUEST_LOG, STRING, schema_of
from pagetide.sources.inputs import read_table
from tests.awkward import make_log_row
from tests.brute_force import is_held_out, octets
from tests.helpers import (
    assert_rows_equal,
    read_records,
    collect_rows,
    run_sql,
    stop,
)


def read_valid_requests(data_dir: str) -> list[dict]:
    log = read_records(data_dir, "request_log")
    return [row for row in log if row["client_ip"] and row["country"]]


def get_unambiguous_countries(rows: list[dict]) -> dict[str, str]:
    """Map IP octets to their country, excluding addresses seen with multiple countries."""
    countries_by_ip = defaultdict(set)
    for row in rows:
        countries_by_ip[octets(row["client_ip"])].add(row["country"])
    return {
        ip: min(countries)
        for ip, countries in countries_by_ip.items()
        if len(countries) == 1
    }


parametrize_nonempty_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward"], indirect=True
)


@parametrize_nonempty_datasets
@pytest.mark.queries("predict_country")
def test_country_model_predicts_training_label_for_unambiguous_ips(results, data_dir):
    rows = read_valid_requests(data_dir)
    country_by_ip = get_unambiguous_countries(
        [row for row in rows if not is_held_out(row["id"])]
    )
    predictions = results["predict_country"]
    holdout = [
        (r["id"], octets(r["client_ip"]), r["country"])
        for r in rows
        if is_held_out(r["id"])
    ]
    assert_rows_equal(predictions.select(["id", "octets", "actual"]), holdout)
    for _, ip, actual, predicted, correct in collect_rows(predictions):
        assert predicted == country_by_ip.get(ip, predicted)
        assert correct == ("YES" if actual == predicted else "NO")


@pytest.mark.queries("model_accuracy", data="large")
def test_country_model_meets_target_accuracy(results):
    assert (
        results["model_accuracy"]["accuracy"][0].as_py()
        >= COUNTRY_MODEL_SPEC.target_accuracy
    )


@pytest.mark.queries("predict_country_unseen_ips", data="large")
def test_country_model_generalizes_to_unseen_ips(results, large_dir):
    country_counts = defaultdict(Counter)
    for row in read_valid_requests(large_dir):
        if octets(row["client_ip"]) != "0.0.0.0" and is_held_out(row["client_ip"]):
            country_counts[row["client_ip"]][row["country"]] += 1
    predictions = results["predict_country_unseen_ips"]
    expected = [
        (ip, c.total(), max(sorted(c), key=c.get)) for ip, c in country_counts.items()
    ]
    assert_rows_equal(predictions.drop_columns("predicted"), expected)
    assert sum(row[2] == row[3] for row in collect_rows(predictions)) >= 0.75 * len(
        predictions
    )


@pytest.mark.queries("predict_income", "income_class_report", data="sample")
def test_income_model_meets_target_and_beats_majority_class_baseline(
    results, sample_dir
):
    rows = [row for row in read_valid_requests(sample_dir) if row["income"].strip()]
    holdout = [(row["id"], row["income"]) for row in rows if is_held_out(row["id"])]
    predictions = results["predict_income"]
    assert_rows_equal(predictions.select(["id", "actual"]), holdout)
    correct = Counter(row[1] for row in collect_rows(predictions) if row[1] == row[2])
    assert correct.total() >= INCOME_MODEL_SPEC.target_accuracy * len(holdout)
    assert correct.total() > max(Counter(income for _, income in holdout).values())

    actual, predicted = (
        Counter(predictions[name].to_pylist()) for name in ("actual", "predicted")
    )
    expected = [
        (i, actual[i], predicted[i], correct[i])
        for i in {row["income"] for row in rows}
    ]
    assert_rows_equal(
        results["income_class_report"].drop_columns(evaluation.METRIC_COLUMNS), expected
    )


@pytest.mark.queries("income_feature_importances", data="sample")
def test_income_feature_importances_favor_age_and_country(results):
    ranked = collect_rows(results["income_feature_importances"])
    importances = {feature: importance for feature, importance, _ in ranked}
    assert importances.keys() == {
        "gender",
        "age",
        "time_of_day",
        "country",
        "is_banned",
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["age"] + importances["country"]
        > importances["gender"] + importances["is_banned"]
    )
    assert [row[2] for row in sorted(ranked, key=lambda row: -row[1])] == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.queries("fill_missing_income", data="sample")
def test_imputed_income_is_common_for_same_age_and_country(results, sample_dir):
    rows = read_valid_requests(sample_dir)
    income_counts = defaultdict(Counter)
    for row in rows:
        if row["income"].strip():
            income_counts[row["age"], row["country"]][row["income"]] += 1
    imputed = results["fill_missing_income"]
    missing = [
        (row["id"], row["age"], row["country"])
        for row in rows
        if not row["income"].strip()
    ]
    assert_rows_equal(imputed.drop_columns("predicted"), missing)
    is_common = [
        income_counts[age, country][income]
        >= income_counts[age, country].most_common(2)[-1][1]
        for _, age, country, income in collect_rows(imputed)
        if income_counts[age, country].total() >= 100
    ]
    assert is_common and sum(is_common) >= 0.7 * len(is_common)


@pytest.mark.queries(
    "predict_income",
    "income_class_report",
    "income_feature_importances",
    "fill_missing_income",
    "predict_country_unseen_ips",
    "split_train_test",
    "model_drift",
    data="empty",
)
def test_empty_training_set_returns_no_rows(results):
    assert [name for name, rows in results.items() if len(rows)] == []


@pytest.mark.parametrize("query", [models.predict_country, models.migrate_and_train])
def test_country_model_jobs_raise_on_empty_training_set(spark, empty_dir, query):
    with pytest.raises(EmptyTrainingSetError):
        query(spark, empty_dir)


@pytest.mark.queries("split_train_test", data="sample")
def test_exact_split_is_unbiased_and_partition_independent(
    spark, results, sample_dir, monkeypatch
):
    rows = read_valid_requests(sample_dir)
    is_test = dict(collect_rows(results["split_train_test"]))
    assert len(is_test) == len(rows) and sum(is_test.values()) == math.ceil(
        len(rows) / 5
    )
    groups = defaultdict(list)
    for position, row in enumerate(sorted(rows, key=lambda row: row["id"])):
        for group in (
            row["country"],
            row["client_ip"],
            row["created_at"].date(),
            position // 100,
        ):
            groups[group].append(is_test[row["id"]])
    for flags in groups.values():
        assert len(flags) < 100 or abs(sum(flags) / len(flags) - 0.2) <= 3 / math.sqrt(
            len(flags)
        )

    monkeypatch.setattr("pagetide.operators.quantiles.TASK_ROWS", 10)
    shuffled_df = features.model_rows(
        read_table(spark, sample_dir, "request_log")
    ).repartition(7)
    assert_rows_equal(
        features.exact_train_test_split(shuffled_df.select("id")), is_test.items()
    )


def test_category_encoding_round_trips_and_flags_unseen_values(spark):
    values = [("b",), ("",), ("B",), ("new",)]
    df = create_local_df(spark, values, schema_of(age=STRING))
    code_columns = {"age": "code"}
    codes = features.build_category_codes(df.filter("age != 'new'"), ["age"])
    encoded_df = features.encode(df, codes, code_columns)
    assert_rows_equal(encoded_df, [("", 0), ("B", 1), ("b", 2), ("new", -1)])
    decoded_df = features.decode(encoded_df.drop("age"), codes, code_columns)
    assert_rows_equal(decoded_df, [(0, ""), (1, "B"), (2, "b"), (-1, None)])


def test_never_predicted_class_scores_zero(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")]
    predictions_df = create_local_df(
        spark, pairs, schema_of(actual=STRING, predicted=STRING)
    )
    assert_rows_equal(evaluation.accuracy(predictions_df), [(4, 2, 0.5)])
    assert_rows_equal(
        evaluation.class_report(predictions_df),
        [
            ("class", "a", 2 / 3, 2 / 3, 2 / 3, 3),
            ("class", "b", 0.0, 0.0, 0.0, 1),
            ("class", "c", 0.0, 0.0, 0.0, 0),
            ("macro", "", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted", "", 0.5, 0.5, 0.5, 4),
            ("accuracy", "", 0.5, 0.5, 0.5, 4),
        ],
    )


@pytest.mark.queries(
    "write_model_reports",
    "predict_country",
    "prediction_sample",
    "class_report",
    data="sample",
)
def test_report_includes_metrics_all_classes_and_prediction_sample(results, sample_dir):
    lines = defaultdict(list)
    for model, line_number, line in sorted(
        collect_rows(results["write_model_reports"])
    ):
        lines[model].append(line)
        assert line_number == len(lines[model])
    predictions = sorted(collect_rows(results["predict_country"]))
    text = "\n".join(lines["country"])
    accuracy = sum(row[4] == "YES" for row in predictions) / len(predictions)
    train_count = len(read_valid_requests(sample_dir)) - len(predictions)
    for expected in [train_count, f"{accuracy:.2%}", "Training time", "weighted mean"]:
        assert str(expected) in text

    assert_rows_equal(results["prediction_sample"], predictions[:100])
    reported_ids = [int(line.split()[0]) for line in lines["country"][-100:]]
    assert reported_ids == [row[0] for row in predictions[:100]]
    support = Counter(row[2] for row in predictions)
    class_rows = [
        row for row in collect_rows(results["class_report"]) if row[0] == "class"
    ]
    assert +Counter({row[1]: row[5] for row in class_rows}) == support
    assert all(f"{row[5]}  '{row[1]}'" in text for row in class_rows)
    assert (
        "Feature importances" in lines["income"]
        and "Scores by class" in lines["income"]
    )


def test_report_does_not_truncate_class_list(spark):
    label = format_string("class %05d", "id")
    predictions_df = spark.range(10_001).withColumns(
        {"actual": label, "predicted": label}
    )
    summary = reports.TrainingSummary("country", 0, 10_001, 10_001, 1.0, 0.0, {})
    scores_df = evaluation.class_report(predictions_df)
    lines = collect_rows(
        reports.render_report(
            COUNTRY_MODEL_SPEC, summary, scores_df, predictions_df.take(1)
        )
    )
    reported_classes = [line.split("'")[1] for (line,) in lines if "'" in line]
    assert reported_classes == [f"class {number:05d}" for number in range(10_001)]


def assert_trained_after_migration(
    summary, log: list[dict], data_dir: str, *, ids_known: bool
):
    """Assert the summary matches the log after assigning each IP one country. Expects ID order."""
    lookup_rows = read_records(data_dir, "ip_country")
    country_by_ip = {
        row["client_ip"]: row["country"] for row in [*reversed(log), *lookup_rows]
    }
    rows = [row | {"country": country_by_ip[row["client_ip"]]} for row in log]
    rows = [row for row in rows if row["client_ip"] and row["country"]]
    metrics = {row["model"]: row for row in summary.to_pylist()}
    for model, labeled in [
        ("country", rows),
        ("income", [r for r in rows if r["income"].strip()]),
    ]:
        assert metrics[model]["train_rows"] + metrics[model]["test_rows"] == len(
            labeled
        )
        assert metrics[model]["class_count"] == len({row[model] for row in labeled})
        assert not ids_known or metrics[model]["test_rows"] == sum(
            is_held_out(r["id"]) for r in labeled
        )
    return rows, metrics


@pytest.mark.queries("migrate_and_train", data="sample")
def test_models_trained_on_migrated_log_meet_minimum_accuracy(results, sample_dir):
    log = sorted(read_records(sample_dir, "request_log"), key=lambda row: row["id"])
    summary = results["migrate_and_train"]
    rows, metrics = assert_trained_after_migration(
        summary, log, sample_dir, ids_known=True
    )
    train_ips = {
        octets(row["client_ip"]) for row in rows if not is_held_out(row["id"])
    } - {"0.0.0.0"}
    seen_in_training = [
        octets(row["client_ip"]) in train_ips for row in rows if is_held_out(row["id"])
    ]
    assert metrics["country"]["accuracy"] >= 0.99 * sum(seen_in_training) / len(
        seen_in_training
    )
    assert metrics["income"]["accuracy"] >= 0.40


@pytest.mark.queries("requests_to_models", data="awkward")
def test_new_requests_are_appended_to_log_before_training(results, awkward_dir):
    logged_sql = "FROM classified WHERE http_status IN (200, 403) ORDER BY request_id"
    incoming = run_sql(awkward_dir, f"WITH {CLASSIFIED_CTE} {logged_sql}").to_pylist()
    added = [
        row
        for row in incoming
        if all(len(row[k]) <= max_len for k, max_len in LOG_WIDTHS.items())
    ]
    log = (
        sorted(read_records(awkward_dir, "request_log"), key=lambda row: row["id"])
        + added
    )
    assert_trained_after_migration(
        results["requests_to_models"], log, awkward_dir, ids_known=False
    )


@pytest.mark.queries("model_drift", data="sample")
def test_model_drift_compares_daily_accuracy_with_targets(results, sample_dir):
    valid_sql = (
        "FROM parsed WHERE http_method = 'GET' AND client_ip <> '' AND country <> ''"
    )
    incoming = run_sql(sample_dir, f"WITH {PARSED_CTE} {valid_sql}").to_pylist()
    daily_metrics = results["model_drift"]
    row_counts = Counter(("country", row["log_date"]) for row in incoming)
    row_counts += Counter(
        ("income", row["log_date"]) for row in incoming if row["income"].strip()
    )
    assert_rows_equal(
        daily_metrics.select(range(3)),
        [(*key, count) for key, count in row_counts.items()],
    )

    correct, total = Counter(), Counter()
    for model, _, count, accuracy, retrain in collect_rows(daily_metrics):
        assert retrain == (accuracy < {"country": 0.99, "income": 0.40}[model])
        correct[model] += round(count * accuracy)
        total[model] += count
    country_by_ip = get_unambiguous_countries(read_valid_requests(sample_dir))
    min_correct = sum(
        country_by_ip.get(octets(row["client_ip"])) == row["country"]
        for row in incoming
    )
    assert (
        correct["country"] >= min_correct > 0
        and correct["income"] >= 0.40 * total["income"]
    )


@pytest.mark.parametrize(
    "side", [True, False], ids=["only test rows", "only training rows"]
)
def test_empty_train_or_test_split_yields_no_predictions(spark, side):
    rows = [make_log_row(n) for n in range(20) if is_held_out(n) == side]
    holdout_eval = HoldoutEvaluation(
        INCOME_MODEL_SPEC, create_local_df(spark, rows, REQUEST_LOG)
    )
    assert_rows_equal(
        holdout_eval.class_scores(), [] if side else [("low", 0, 0, 0, 0.0, 0.0, 0.0)]
    )
    assert [row[1] for row in collect_rows(holdout_eval.importances())] == (
        [] if side else [0.0] * 5
    )
