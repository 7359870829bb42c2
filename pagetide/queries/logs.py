"""Reports on the stored request and error logs."""

import uuid
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    length,
    lit,
    pmod,
    when,
)

from pagetide.functions.timestamps import to_utc_date
from pagetide.operators import journeys, site_health, traffic, visits
from pagetide.plans.ingest import Ingester
from pagetide.queries.shared_sql import (
    LOG_GROUPS_CTE,
    LOGGED_FILE_NAME_EXPR,
    ROUTED_CTE,
)
from pagetide.runtime.scratch import create_scratch_folder
from pagetide.runtime.session import run_concurrently
from pagetide.sources.database import LOG_TABLES, LogDatabase
from pagetide.sources.inputs import read_table
from pagetide.sources.tables import TARGET_FILE_BYTES, AppendTable

_RANKED_GROUPS = f"""{LOG_GROUPS_CTE},
ranked AS (
    SELECT dimension,
           row_number() OVER (
               PARTITION BY dimension ORDER BY request_count DESC, g.label)::INT AS place,
           if(g.label = '', '(unknown)', g.label) AS label, request_count
    FROM log_groups g)"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _read_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "error_log")


def _create_database_with_history(spark: SparkSession, data_dir: str) -> LogDatabase:
    database = LogDatabase(
        spark, f"logs_{uuid.uuid4().hex}", create_scratch_folder(spark).path
    )
    database.load("requests", _requests(spark, data_dir))
    database.load("errors", _read_error_log(spark, data_dir))
    return database


def create_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a log database, load historical logs, rerun the setup, and count rows per day."""
    database = LogDatabase(spark, _create_database_with_history(spark, data_dir).name)
    return traffic.daily_log_stats({name: database.table(name) for name in LOG_TABLES})


CREATE_LOG_TABLES_SQL = """
SELECT table_name, (created_at AT TIME ZONE 'UTC')::DATE AS log_date, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id,
       date_trunc('millisecond', max(created_at)) AS last_created_at
FROM (SELECT 'requests' AS table_name, id, created_at FROM request_log
      UNION ALL SELECT 'errors', id, created_at FROM error_log)
GROUP BY ALL"""


def ingest_into_log_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw requests into a log database, write traffic reports, and count rows by status."""
    database = _create_database_with_history(spark, data_dir)
    objects = read_table(spark, data_dir, "site_objects")
    ingester = Ingester(database, objects, outputs=(*LOG_TABLES, "quarantine"))
    ingester.ingest(read_table(spark, data_dir, "raw_requests"))
    reports = traffic.standard_reports(database.table("requests"))
    reports.write.parquet((database.folder / "traffic_report").path)

    request_status = when(col("is_banned") == 1, 403).otherwise(200)
    requests, errors = (
        database.table(name).select(lit(name), to_utc_date(col("created_at")), status)
        for name, status in [
            ("requests", request_status),
            ("errors", col("error_code")),
        ]
    )
    log_records = requests.union(errors).toDF("table_name", "log_date", "http_status")
    return log_records.groupBy(log_records.columns).agg(count("*").alias("row_count"))


INGEST_INTO_LOG_DATABASE_SQL = f"""
WITH {ROUTED_CTE}
SELECT destination AS table_name, log_date, http_status, count(*) AS row_count
FROM (SELECT destination, log_date, http_status FROM routed
      WHERE destination IN ('requests', 'errors')
      UNION ALL
      SELECT 'requests', (created_at AT TIME ZONE 'UTC')::DATE, if(is_banned = 1, 403, 200)
      FROM request_log
      UNION ALL
      SELECT 'errors', (created_at AT TIME ZONE 'UTC')::DATE, error_code FROM error_log)
GROUP BY ALL"""


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client IP, with start/end times, entry/exit paths and counts."""
    return visits.sessionize_visits(_requests(spark, data_dir))


CLIENT_VISITS_SQL = """
WITH paused AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order > 1800e6 AS is_new
    FROM request_log WHERE client_ip <> ''
    WINDOW in_order AS (PARTITION BY client_ip ORDER BY created_at, id)),
counted AS (
    SELECT *,
           count(*) FILTER (is_new) OVER (PARTITION BY client_ip ORDER BY created_at, id) AS visit
    FROM paused)
SELECT client_ip, first(id ORDER BY created_at, id) AS first_id,
       min(created_at) AS started_at, max(created_at) AS ended_at,
       first(requested_file ORDER BY created_at, id) AS entry_path,
       last(requested_file ORDER BY created_at, id) AS exit_path,
       count(*) AS request_count, count(*) FILTER (is_banned = 1) AS banned_count,
       count(DISTINCT requested_file) AS distinct_paths
FROM counted GROUP BY client_ip, visit"""


def return_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping client IPs by the week they were first seen."""
    return visits.weekly_retention(read_table(spark, data_dir, "browse_log"))


RETURN_VISITORS_SQL = """
WITH seen AS (
    SELECT client_ip, date_trunc('week', created_at)::DATE AS seen_week,
           date_trunc('week', min(created_at) OVER (PARTITION BY client_ip))::DATE AS first_week
    FROM browse_log WHERE is_banned = 0 AND client_ip <> ''),
cohorts AS (SELECT first_week, count(DISTINCT client_ip) AS cohort_size FROM seen GROUP BY ALL)
SELECT first_week, ((seen_week - first_week) // 7)::INT AS weeks_later,
       count(DISTINCT client_ip) AS client_count, cohort_size,
       client_count / cohort_size AS return_share
FROM seen JOIN cohorts USING (first_week) GROUP BY first_week, weeks_later, cohort_size"""


def visit_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes shared by multiple visits, ranked within each entry/exit path pair."""
    return journeys.common_routes(read_table(spark, data_dir, "browse_log"))


VISIT_FUNNELS_SQL = """
WITH paused AS (
    SELECT *, requested_file = lag(requested_file) OVER in_order AS is_reload,
           coalesce(epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order > 1800e6, true)
               AS is_new
    FROM browse_log WHERE client_ip <> ''
    WINDOW in_order AS (PARTITION BY client_ip ORDER BY created_at, id)),
steps AS (
    SELECT *,
           count(*) FILTER (is_new) OVER (PARTITION BY client_ip ORDER BY created_at, id) AS visit
    FROM paused WHERE is_new OR NOT is_reload),
visits AS (
    SELECT list(requested_file ORDER BY created_at, id) AS paths,
           first(id ORDER BY created_at, id) AS first_id
    FROM steps GROUP BY client_ip, visit),
routes AS (
    SELECT paths, count(*) AS visit_count, min(first_id) AS first_id FROM visits GROUP BY paths)
SELECT paths[1] AS entry_path, paths[-1] AS exit_path,
       row_number() OVER (same_ends ORDER BY visit_count DESC, first_id) AS place,
       array_to_string(paths, ' > ') AS route, len(paths) AS step_count, visit_count,
       visit_count / sum(visit_count) OVER same_ends AS share, first_id
FROM routes WINDOW same_ends AS (PARTITION BY paths[1], paths[-1]) QUALIFY visit_count >= 2"""


def compact_log_tables(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load both logs in eight batches (two replayed), compact them, and count files per day.

    Batches are appended in two overlapping ranges, and compaction runs after each range.
    """
    root = create_scratch_folder(spark)
    log_date = to_utc_date(col("created_at")).alias("log_date")

    def load_and_compact(name: str, df: DataFrame) -> DataFrame:
        table = AppendTable(
            root / name, LOG_TABLES[name], ["id"], dated_by="created_at"
        )
        for batch_ids in (range(6), range(4, 8)):
            for batch_id in batch_ids:
                table.append(
                    df.filter(pmod("id", lit(8)) == batch_id), tag=f"part-{batch_id}"
                )
            table.compact(target_bytes)
            table.remove_replaced(after=timedelta(0))
        compacted_df = table.read().withColumn("file", input_file_name())
        return compacted_df.groupBy(lit(name).alias("table_name"), log_date).agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(length("requested_file")).alias("path_chars"),
            count_distinct("file").alias("file_count"),
        )

    request_stats, error_stats = run_concurrently(
        spark,
        partial(load_and_compact, "requests", _requests(spark, data_dir)),
        partial(load_and_compact, "errors", _read_error_log(spark, data_dir)),
    )
    return request_stats.union(error_stats)


# Assumes each day's data fits in a single file of the target size.
COMPACT_LOG_TABLES_SQL = """
SELECT table_name, (created_at AT TIME ZONE 'UTC')::DATE AS log_date, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, sum(length(requested_file))::BIGINT AS path_chars,
       1::BIGINT AS file_count
FROM (SELECT 'requests' AS table_name, id, created_at, requested_file FROM request_log
      UNION ALL SELECT 'errors', id, created_at, requested_file FROM error_log)
GROUP BY ALL"""


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six standard reports: outcomes, bans, genders, and top countries/age/income."""
    return traffic.standard_reports(_requests(spark, data_dir))


TRAFFIC_REPORT_SQL = f"""
WITH {_RANKED_GROUPS}
SELECT dimension AS report, place, label, request_count FROM ranked
WHERE dimension = 'gender' OR place <= if(dimension = 'country', 5, 1)
UNION ALL SELECT 'outcome', 1, 'successful', sum((is_banned = 0)::INT)::BIGINT FROM request_log
UNION ALL SELECT 'outcome', 2, 'unsuccessful', sum((is_banned = 1)::INT)::BIGINT FROM request_log
UNION ALL SELECT 'banned', 1, 'banned', count(*) FROM request_log WHERE is_banned = 1"""


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and unsuccessful requests."""
    return traffic.outcome_counts(_requests(spark, data_dir))


OUTCOME_COUNTS_SQL = """
SELECT sum((is_banned = 0)::INT)::BIGINT AS successful,
       sum((is_banned = 1)::INT)::BIGINT AS unsuccessful
FROM request_log"""


def banned_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests from banned countries."""
    return traffic.banned_count(_requests(spark, data_dir))


BANNED_COUNT_SQL = (
    "SELECT count(*) AS banned_count FROM request_log WHERE is_banned = 1"
)


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by gender, in descending order."""
    return traffic.top_groups(_requests(spark, data_dir), "gender")


GENDER_COUNTS_SQL = f"""
WITH {_RANKED_GROUPS} SELECT place, label, request_count FROM ranked WHERE dimension = 'gender'"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by request count, including banned countries."""
    return traffic.top_groups(_requests(spark, data_dir), "country", 5)


TOP_COUNTRIES_SQL = f"""
WITH {_RANKED_GROUPS}
SELECT place, label, request_count FROM ranked WHERE dimension = 'country' AND place <= 5"""


def top_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age group with the most requests."""
    return traffic.top_groups(_requests(spark, data_dir), "age", 1)


TOP_AGE_GROUP_SQL = f"""
WITH {_RANKED_GROUPS}
SELECT place, label, request_count FROM ranked WHERE dimension = 'age' AND place = 1"""


def top_income_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income group with the most requests."""
    return traffic.top_groups(_requests(spark, data_dir), "income", 1)


TOP_INCOME_GROUP_SQL = f"""
WITH {_RANKED_GROUPS}
SELECT place, label, request_count FROM ranked WHERE dimension = 'income' AND place = 1"""


def country_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, ban and distinct IP counts and top gender, age and income per country."""
    return traffic.country_audience(_requests(spark, data_dir))


COUNTRY_AUDIENCE_SQL = """
WITH log AS (SELECT *, lower(strip_accents(country)) AS home FROM request_log),
leaders AS (
    SELECT home, trait, min(spelling) AS label
    FROM (SELECT home, unnest(['gender', 'age', 'income']) AS trait,
                 unnest([gender, age, income]) AS spelling FROM log)
    GROUP BY home, trait, lower(strip_accents(spelling))
    QUALIFY row_number() OVER (PARTITION BY home, trait ORDER BY count(*) DESC, label) = 1)
SELECT min(country) AS country, count(*) AS request_count,
       count(*) FILTER (is_banned = 1) AS banned_count,
       count(DISTINCT nullif(client_ip, '')) AS distinct_ips,
       (SELECT label FROM leaders WHERE home = log.home AND trait = 'gender') AS top_gender,
       (SELECT label FROM leaders WHERE home = log.home AND trait = 'age') AS top_age,
       (SELECT label FROM leaders WHERE home = log.home AND trait = 'income') AS top_income
FROM log GROUP BY home"""


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily success rate from the combined request and error logs."""
    return traffic.daily_outcomes(
        _requests(spark, data_dir), _read_error_log(spark, data_dir)
    )


DAILY_OUTCOMES_SQL = """
SELECT *, served / nullif(served + forbidden + bad_request + not_found + server_error, 0)
          AS success_rate
FROM (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS log_date,
             count(*) FILTER (is_banned = 0) AS served,
             count(*) FILTER (is_banned = 1) AS forbidden,
             count(*) FILTER (error_code = 400) AS bad_request,
             count(*) FILTER (error_code = 404) AS not_found,
             count(*) FILTER (error_code = 500) AS server_error
      FROM (FROM request_log UNION ALL BY NAME FROM error_log) GROUP BY ALL)"""


def top_failing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five failing files per error code and whether each is currently stored."""
    objects = read_table(spark, data_dir, "site_objects")
    return site_health.top_failing_files(_read_error_log(spark, data_dir), objects)


TOP_FAILING_FILES_SQL = f"""
SELECT error_code, file_name,
       row_number() OVER (PARTITION BY error_code ORDER BY count(*) DESC, file_name)::INT AS place,
       count(*) AS error_count, max(created_at) AS last_failed_at,
       file_name <> '' AND 'site/' || file_name IN (SELECT object_name FROM site_objects)
           AS is_stored
FROM (SELECT *, {LOGGED_FILE_NAME_EXPR} AS file_name FROM error_log)
GROUP BY error_code, file_name QUALIFY place <= 5"""


def reconcile_forbidden_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bans across both logs and the alert queue; return mismatches by date and path."""
    messages = read_table(spark, data_dir, "alert_messages", spread=True)
    return traffic.reconcile_banned_requests(
        _requests(spark, data_dir), _read_error_log(spark, data_dir), messages
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct IP and path counts per day, per week and overall."""
    return traffic.approx_distinct_clients(_requests(spark, data_dir))
