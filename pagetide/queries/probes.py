"""Queries over test client probe results: throughput, zones, outages and failovers."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import probes
from pagetide.queries.shared_sql import PROBES_CTE
from pagetide.sources.inputs import read_table

_SEQUENCED = f"""{PROBES_CTE},
sequenced AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY started_at, probe_id) AS seq
    FROM probes)"""


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_results")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures, elapsed time and throughput for each client run."""
    return probes.run_summary(_read_probes(spark, data_dir))


RUN_SUMMARY_SQL = f"""
WITH {PROBES_CTE}
SELECT run_id, count(*) AS attempts, count(*) FILTER (http_status = 200) AS successes,
       attempts - successes AS failures,
       (epoch_us(max(coalesce(ended_at, started_at))) - epoch_us(min(started_at))) / 1e6
           AS elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN attempts / elapsed_seconds END AS attempts_per_second
FROM probes GROUP BY run_id"""


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's attempts by HTTP status, with a separate row for transport failures."""
    return probes.status_breakdown(_read_probes(spark, data_dir))


STATUS_BREAKDOWN_SQL = f"""
WITH {PROBES_CTE}
SELECT run_id, coalesce(http_status::VARCHAR, 'ERR') AS status_label,
       row_number() OVER (PARTITION BY run_id ORDER BY status_label)::INT AS place,
       count(*) AS attempts
FROM probes GROUP BY run_id, status_label"""


def zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's probe distribution by zone, including the share with no response."""
    return probes.zone_share(_read_probes(spark, data_dir))


ZONE_SHARE_SQL = f"""
WITH {PROBES_CTE}
SELECT run_id, if(http_status IS NULL, 'ERRORS', coalesce(server_zone, 'unknown')) AS zone_label,
       count(*) AS attempts,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share_percent
FROM probes GROUP BY run_id, zone_label"""


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outages with their first failure, last failure and recovery times."""
    return probes.outage_episodes(_read_probes(spark, data_dir))


OUTAGE_EPISODES_SQL = f"""
WITH {_SEQUENCED},
failures AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER run > 15e6 AS opens
    FROM sequenced WHERE http_status IS NULL OR http_status >= 500
    WINDOW run AS (PARTITION BY run_id ORDER BY seq)),
episodes AS (
    SELECT run_id, arg_min(probe_id, seq) AS first_probe_id, min(started_at) AS first_failed_at,
           max(started_at) AS last_failed_at, count(*) AS failed_probes, max(seq) AS last_seq
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY seq) AS episode
          FROM failures)
    GROUP BY run_id, episode)
SELECT * EXCLUDE (last_seq),
       (SELECT min(started_at) FROM sequenced s
        WHERE s.run_id = e.run_id AND seq > last_seq AND http_status = 200) AS recovered_at
FROM episodes e"""


def zone_failover_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each zone's responses per run and count the probe outcomes during each gap."""
    return probes.failover_gaps(_read_probes(spark, data_dir))


ZONE_FAILOVER_GAPS_SQL = f"""
WITH {_SEQUENCED},
gaps AS (
    SELECT *, lead(started_at) OVER in_zone AS back_at, lead(seq) OVER in_zone AS back_seq
    FROM sequenced WHERE server_zone IS NOT NULL AND http_status IS NOT NULL
    WINDOW in_zone AS (PARTITION BY run_id, server_zone ORDER BY seq)
    QUALIFY epoch_us(back_at) - epoch_us(started_at) > 15e6)
SELECT g.run_id, g.server_zone, g.probe_id AS last_probe_id, g.started_at AS last_seen_at, back_at,
       count(s.seq) - count(s.http_status) AS lost_probes, count(s.http_status) AS other_replies
FROM gaps g LEFT JOIN sequenced s ON s.run_id = g.run_id AND s.seq > g.seq AND s.seq < back_seq
GROUP BY ALL"""


def zone_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily failure rate and error budget usage for a 99% availability SLO."""
    return probes.error_budget(_read_probes(spark, data_dir))


ZONE_ERROR_BUDGET_SQL = f"""
WITH {PROBES_CTE},
zones AS (SELECT DISTINCT run_id, server_zone AS shared_with FROM probes
          WHERE http_status IS NOT NULL AND server_zone IS NOT NULL),
parts AS (
    SELECT started_at, http_status, server_zone AS owner, 0 AS lost
    FROM probes WHERE http_status IS NOT NULL
    UNION ALL
    SELECT started_at, NULL, shared_with, 1 / count(*) OVER (PARTITION BY probe_id)
    FROM probes LEFT JOIN zones USING (run_id) WHERE http_status IS NULL)
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS probe_date,
       coalesce(owner, 'unknown') AS server_zone, count(http_status) AS replies,
       count(*) FILTER (http_status >= 500) AS server_errors, sum(lost) AS lost_probes,
       (server_errors + lost_probes) / (replies + lost_probes) AS failure_share,
       failure_share / (1 - 0.99::DOUBLE) AS budget_used
FROM parts GROUP BY 1, 2"""
