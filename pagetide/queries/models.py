"""Dataset, training and evaluation queries for the country and income models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagetide.ml import drift, estimates, evaluation, features
from pagetide.ml.estimates import HoldoutEvaluation
from pagetide.ml.models import COUNTRY_MODEL_SPEC, INCOME_MODEL_SPEC
from pagetide.plans import chain, training
from pagetide.runtime.folders import Folder
from pagetide.runtime.scratch import create_scratch_folder
from pagetide.sources.inputs import read_table
from pagetide.sources.stores import create_scratch_log_store

_MODEL_ROWS = r"""
model_rows AS (
    SELECT id, client_ip, country, gender, age, income, is_banned, time_of_day
    FROM request_log WHERE client_ip <> '' AND country <> ''),
income_rows AS (FROM model_rows WHERE regexp_matches(income, '[^\t-\r\x{85}\p{Z}]'))"""

_LOOKUP_PREDICTIONS = """
predictions AS (
    SELECT r.country AS actual, l.country AS predicted
    FROM request_log r JOIN ip_country l USING (client_ip)
    WHERE client_ip <> '' AND r.country <> '' AND l.country <> '')"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_country")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.model_rows(_requests(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input rows under both the original and the migrated log schema."""
    requests = _requests(spark, data_dir)
    lookup = _lookup(spark, data_dir)
    original, migrated = (
        features.model_rows(log, lookup).select(
            lit(version).alias("schema_version"), "*"
        )
        for version, log in [
            ("original", requests),
            ("migrated", requests.drop("country")),
        ]
    )
    return original.union(migrated)


TRAINING_ROWS_SQL = f"""
WITH {_MODEL_ROWS}
SELECT 'original' AS schema_version, * FROM model_rows
UNION ALL
SELECT 'migrated', id, client_ip, l.country, gender, age, income, is_banned, time_of_day
FROM request_log JOIN ip_country l USING (client_ip) WHERE client_ip <> '' AND l.country <> ''"""


def income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input rows that have a non-blank income label."""
    return features.with_income(_rows(spark, data_dir))


INCOME_ROWS_SQL = f"WITH {_MODEL_ROWS} SELECT * FROM income_rows"


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, distinct counts and class labels for each model's dataset."""
    return features.profile_datasets(_rows(spark, data_dir))


_PROFILE_FIGURES = """
count(*) AS row_count, count(DISTINCT client_ip) AS distinct_ips,
count(DISTINCT country) AS distinct_countries, count(DISTINCT income) AS distinct_incomes,
count(*) FILTER (('0x' || md5('42:' || id)[:8])::BIGINT % 100 >= 20) AS train_rows,
row_count - train_rows AS test_rows"""

DATASET_PROFILE_SQL = f"""
WITH {_MODEL_ROWS}
SELECT 'country' AS data_set, {_PROFILE_FIGURES},
       coalesce(string_agg(DISTINCT country, '|' ORDER BY country), '') AS class_labels
FROM model_rows
UNION ALL
SELECT 'income', {_PROFILE_FIGURES}, coalesce(string_agg(DISTINCT income, '|' ORDER BY income), '')
FROM income_rows"""


def ip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country model's feature table: the four IP address octets and the label."""
    return features.with_octets(_rows(spark, data_dir)).select(
        "id", *features.OCTET_COLUMNS, "country"
    )


IP_FEATURES_SQL = rf"""
WITH {_MODEL_ROWS}
SELECT id, o[1]::INT AS octet_1, o[2]::INT AS octet_2, o[3]::INT AS octet_3, o[4]::INT AS octet_4,
       country
FROM (SELECT *, regexp_full_match(client_ip, '([0-9]{{1,9}}\.){{3}}[0-9]{{1,9}}') AS is_valid,
             string_split(if(is_valid, client_ip, '0.0.0.0'), '.') AS o
      FROM model_rows)"""


def encode_features(
    spark: SparkSession, data_dir: str, codes_path: str | None = None
) -> DataFrame:
    """Build the income model's feature table, ordinal-encoding its categorical features and label.

    The category mapping is saved to ``codes_path`` if given, otherwise to scratch space.
    """
    labeled_df = features.with_income(_rows(spark, data_dir))
    output_columns = {**features.ENCODED_FEATURES, "income": "income_code"}
    codes_dir = (
        Folder(spark, codes_path)
        if codes_path
        else create_scratch_folder(spark) / "codes"
    )
    codes = features.save_category_codes(labeled_df, list(output_columns), codes_dir)
    return features.encode(labeled_df, codes, output_columns).select(
        "id", *INCOME_MODEL_SPEC.features, "income_code"
    )


ENCODE_FEATURES_SQL = f"""
WITH {_MODEL_ROWS}
SELECT id, (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender_code,
       (dense_rank() OVER (ORDER BY age) - 1)::INT AS age_code,
       (dense_rank() OVER (ORDER BY time_of_day) - 1)::INT AS time_code,
       (dense_rank() OVER (ORDER BY country) - 1)::INT AS country_code, is_banned,
       (dense_rank() OVER (ORDER BY income) - 1)::INT AS income_code
FROM income_rows"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded random train/test split that holds out exactly 20% of the rows."""
    return features.exact_train_test_split(_rows(spark, data_dir).select("id"))


def predict_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the country model, publish its report and return its test set predictions."""
    df = _rows(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    return training.publish_model(
        COUNTRY_MODEL_SPEC, df, output_dir, required=True
    ).predictions()


def predict_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the income model, publish its report and return its test set predictions."""
    df = _rows(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    return training.publish_model(INCOME_MODEL_SPEC, df, output_dir).predictions()


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the country model's accuracy on the test set."""
    return evaluation.accuracy(
        HoldoutEvaluation(COUNTRY_MODEL_SPEC, _rows(spark, data_dir)).predictions()
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for the country model."""
    return evaluation.class_report(
        HoldoutEvaluation(COUNTRY_MODEL_SPEC, _rows(spark, data_dir)).predictions()
    )


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country model's first 100 test set predictions for manual inspection."""
    return evaluation.sample_predictions(
        HoldoutEvaluation(COUNTRY_MODEL_SPEC, _rows(spark, data_dir)).predictions()
    )


def predict_country_unseen_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country for IP addresses held out from training."""
    return estimates.predict_held_out_addresses(_rows(spark, data_dir))


def income_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the income model's five features by importance."""
    return HoldoutEvaluation(INCOME_MODEL_SPEC, _rows(spark, data_dir)).importances()


def income_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for the income model."""
    return HoldoutEvaluation(INCOME_MODEL_SPEC, _rows(spark, data_dir)).class_scores()


def fill_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-imputed income for each logged request with a missing income."""
    imputed_df = estimates.impute_missing_incomes(_rows(spark, data_dir))
    return imputed_df.select("id", "age", "country", "predicted")


def lookup_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the IP lookup against client-reported countries as the country model's baseline."""
    requests = _requests(spark, data_dir)
    lookup = _lookup(spark, data_dir)
    return evaluation.class_report(evaluation.predict_from_lookup(requests, lookup))


LOOKUP_CLASS_REPORT_SQL = f"""
WITH {_LOOKUP_PREDICTIONS},
classes AS (
    SELECT label, count(*) FILTER (is_actual) AS support,
           count(*) FILTER (is_actual AND hit) AS hits,
           coalesce(hits / nullif(count(*) FILTER (NOT is_actual), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT unnest([actual, predicted]) AS label, unnest([true, false]) AS is_actual,
                 actual = predicted AS hit FROM predictions)
    GROUP BY label)
SELECT 'class' AS row_kind, label, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM classes
UNION ALL
SELECT unnest(['macro', 'weighted', 'accuracy']), '',
       unnest([avg(p), weighted_avg(p, support), sum(hits) / sum(support)]),
       unnest([avg(r), weighted_avg(r, support), sum(hits) / sum(support)]),
       unnest([avg(f), weighted_avg(f, support), sum(hits) / sum(support)]),
       sum(support)::BIGINT
FROM classes HAVING count(*) > 0"""


def write_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models, publish their text reports and return one row per report line."""
    models = training.publish_models(
        _rows(spark, data_dir), create_scratch_folder(spark)
    )
    return training.report_lines(models)


def migrate_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the log, train both models on it, publish them and return a summary."""
    store = create_scratch_log_store(spark).start_from(
        requests=_requests(spark, data_dir), ip_country=_lookup(spark, data_dir)
    )
    return training.overview(
        training.migrate_and_train(store, create_scratch_folder(spark))
    )


def requests_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw requests to published models and return a summary.

    The pipeline runs on a copy of the logs.
    """
    store = create_scratch_log_store(spark).start_from(
        requests=_requests(spark, data_dir),
        errors=read_table(spark, data_dir, "error_log"),
        ip_country=_lookup(spark, data_dir),
    )
    raw_requests = read_table(spark, data_dir, "raw_requests")
    objects = read_table(spark, data_dir, "site_objects")
    return training.overview(
        chain.requests_to_models(
            raw_requests, objects, store, create_scratch_folder(spark)
        )
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the stored log, save them and compute daily accuracy on new traffic."""
    output_dir = create_scratch_folder(spark)
    models = drift.load_or_train_models(
        training.MODELS, _rows(spark, data_dir), output_dir
    )
    daily_accuracy = drift.daily_accuracy(
        models, read_table(spark, data_dir, "raw_requests")
    )
    daily_accuracy.write.parquet((output_dir / "daily_accuracy").path)
    return spark.read.parquet((output_dir / "daily_accuracy").path)
