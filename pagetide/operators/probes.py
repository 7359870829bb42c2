"""Availability metrics from test client probes.

Results may be delivered more than once, so every report deduplicates probes first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from pagetide.functions.timestamps import MINUTE, SECOND, floor_timestamp, to_utc_date
from pagetide.operators.repeats import deduplicate

# Maximum gap between failures in one outage. A zone that does not respond for longer is down.
GAP_SECONDS = 15
AVAILABILITY_TARGET = 0.99


def run_summary(probes: DataFrame) -> DataFrame:
    """Return attempts, successes, failures, elapsed time and throughput for each run."""
    ended_at = coalesce("ended_at", "started_at")
    elapsed = (unix_micros(F.max(ended_at)) - unix_micros(F.min("started_at"))) / SECOND
    attempts = count("*")
    successes = count_if(_is_success())
    return (
        _deduplicate_probes(probes, "started_at", "ended_at", "http_status")
        .groupBy("run_id")
        .agg(
            attempts.alias("attempts"),
            successes.alias("successes"),
            (attempts - successes).alias("failures"),
            elapsed.alias("elapsed_seconds"),
            when(elapsed > 0, attempts / elapsed).alias("attempts_per_second"),
        )
    )


def status_breakdown(probes: DataFrame) -> DataFrame:
    """Count attempts per run and status, ranked lexicographically. 'ERR' means no response."""
    label = coalesce(col("http_status").cast("string"), lit("ERR"))
    row_num = row_number().over(Window.partitionBy("run_id").orderBy("status_label"))
    return _count_attempts_by(probes, label, "status_label").select(
        "run_id", "status_label", row_num.alias("place"), "attempts"
    )


def zone_share(probes: DataFrame) -> DataFrame:
    """Return the distribution of each run's probes across zones. 'ERRORS' means no response."""
    label = when(_has_no_response(), "ERRORS").otherwise(
        coalesce("server_zone", lit("unknown"))
    )
    percent = (
        100 * col("attempts") / F.sum("attempts").over(Window.partitionBy("run_id"))
    )
    return _count_attempts_by(probes, label, "zone_label").withColumn(
        "share_percent", percent
    )


def error_budget(probes: DataFrame, target: float = AVAILABILITY_TARGET) -> DataFrame:
    """Return the failure rate and fraction of the error budget used per UTC day and zone.

    A probe fails on a status of 500 or above, or on no response. Probes with no response have no
    zone, so they are split evenly across the zones that responded at any point in the run, or
    attributed to 'unknown' if none did.
    """
    if not 0 <= target < 1:
        raise ValueError("the target must leave room for some failures")
    probe_date = to_utc_date(col("started_at")).alias("probe_date")
    counts = (
        _deduplicate_probes(probes, "started_at", "http_status", "server_zone")
        .groupBy("run_id", probe_date, _responding_zone().alias("server_zone"))
        .agg(
            count("http_status").alias("replies"),
            count_if(col("http_status") >= 500).alias("server_errors"),
            count_if(_has_no_response()).alias("lost"),
        )
    )
    zones = collect_set("server_zone").over(Window.partitionBy("run_id"))
    lost_per_zone = col("lost") / greatest(size("zones"), lit(1))
    allocated_losses = (
        counts.withColumn("zones", zones)
        .filter("lost > 0")
        .select(
            "probe_date",
            explode_outer("zones").alias("server_zone"),
            lost_per_zone.alias("lost_probes"),
        )
    )
    combined = counts.filter("replies > 0").unionByName(
        allocated_losses, allowMissingColumns=True
    )
    totals = (
        F.sum(name).alias(name) for name in ("replies", "server_errors", "lost_probes")
    )
    daily = (
        combined.fillna(0)
        .fillna("unknown")
        .groupBy("probe_date", "server_zone")
        .agg(*totals)
    )
    failure_rate = expr("(server_errors + lost_probes) / (replies + lost_probes)")
    return daily.withColumns(
        {"failure_share": failure_rate, "budget_used": failure_rate / (1 - target)}
    )


def minute_availability(probes: DataFrame, state_ttl: str | None = None) -> DataFrame:
    """Count attempts, successes, lost probes and zones per run and UTC minute (batch or stream)."""
    attempts = count("*")
    successes = count_if(_is_success())
    results = probes.select(
        "probe_id", "run_id", "started_at", "http_status", "server_zone"
    )
    return (
        deduplicate(results, "probe_id", state_ttl)
        .groupBy(
            "run_id", floor_timestamp(col("started_at"), MINUTE).alias("minute_start")
        )
        .agg(
            attempts.alias("attempts"),
            successes.alias("successes"),
            count_if(_has_no_response()).alias("lost_probes"),
            size(collect_set(_responding_zone())).cast("long").alias("zones_seen"),
            (successes / attempts).alias("availability"),
        )
    )


def outage_episodes(probes: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessionize failures at most ``gap_seconds`` apart into outages.

    A probe fails on no response or a status of 500 or above. ``recovered_at`` is the time of the
    first success after the outage.
    """
    failure = when(_has_no_response() | (col("http_status") >= 500), col("moment"))
    success = when(_is_success(), col("moment"))
    slots = (
        _with_time_slots(probes, gap_seconds, "http_status")
        .withColumn("last", F.max(failure).over(Window.partitionBy("run_id", "slot")))
        .groupBy("run_id", "slot")
        .agg(
            F.min(failure).alias("first"),
            F.max(failure).alias("last"),
            count(failure).alias("failures"),
            F.min(success["started_at"]).alias("succeeded_at"),
            F.min(when(success > col("last"), col("started_at"))).alias("recovered_at"),
        )
    )
    run_window = Window.partitionBy("run_id")
    following_slots = run_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ordered_window = run_window.orderBy("slot")
    is_new_episode = _exceeds_gap(
        lag("last").over(ordered_window), col("first"), gap_seconds
    )
    return (
        slots.withColumn("next_success", F.min("succeeded_at").over(following_slots))
        .filter("failures > 0")
        .withColumn("episode", count_if(is_new_episode).over(ordered_window))
        .groupBy("run_id", "episode")
        .agg(
            min_by("first.probe_id", "slot").alias("first_probe_id"),
            F.min("first.started_at").alias("first_failed_at"),
            F.max("last.started_at").alias("last_failed_at"),
            F.sum("failures").alias("failed_probes"),
            max_by(coalesce("recovered_at", "next_success"), "slot").alias(
                "recovered_at"
            ),
        )
        .drop("episode")
    )


def failover_gaps(probes: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` between consecutive responses from a zone.

    Lost probes and other responses during a gap are counted by subtracting the running counts at
    its start from those at its end.
    """
    running_window = Window.partitionBy("run_id", "slot").orderBy(
        "started_at", "probe_id"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = struct(
        "started_at",
        "probe_id",
        count_if(_has_no_response()).over(running_window).alias("lost"),
        count("http_status").over(running_window).alias("replies"),
    )
    slots = (
        _with_time_slots(
            probes, gap_seconds, "http_status", _responding_zone().alias("server_zone")
        )
        .withColumn("mark", running_counts)
        .groupBy("run_id", "slot", "server_zone")
        .agg(
            F.min("mark").alias("first"),
            F.max("mark").alias("last"),
            count_if(_has_no_response()).alias("lost"),
            count("http_status").alias("replies"),
        )
    )
    preceding_slots = Window.partitionBy("run_id").orderBy("slot")
    preceding_slots = preceding_slots.rangeBetween(Window.unboundedPreceding, -1)

    def add_preceding_counts(boundary: str) -> Column:
        cumulative = col(boundary)
        for name in ("lost", "replies"):
            offset = coalesce(F.sum(name).over(preceding_slots), lit(0))
            cumulative = cumulative.withField(name, col(f"{boundary}.{name}") + offset)
        return cumulative

    zone_window = Window.partitionBy("run_id", "server_zone").orderBy("slot")
    return (
        slots.withColumns(
            {boundary: add_preceding_counts(boundary) for boundary in ("first", "last")}
        )
        .filter("server_zone IS NOT NULL")
        .withColumn("back", lead("first").over(zone_window))
        .filter(_exceeds_gap(col("last"), col("back"), gap_seconds))
        .select(
            "run_id",
            "server_zone",
            col("last.probe_id").alias("last_probe_id"),
            col("last.started_at").alias("last_seen_at"),
            col("back.started_at").alias("back_at"),
            (col("back.lost") - col("last.lost")).alias("lost_probes"),
            (col("back.replies") - col("last.replies") - 1).alias("other_replies"),
        )
    )


def _deduplicate_probes(probes: DataFrame, *columns: Column | str) -> DataFrame:
    return probes.select("probe_id", "run_id", *columns).distinct()


def _count_attempts_by(probes: DataFrame, label: Column, column_name: str) -> DataFrame:
    labelled = _deduplicate_probes(probes, label.alias(column_name))
    return labelled.groupBy("run_id", column_name).agg(count("*").alias("attempts"))


def _with_time_slots(
    probes: DataFrame, gap_seconds: int, *columns: Column | str
) -> DataFrame:
    """Deduplicate probes and add a sort key (``moment``) and a time bucket (``slot``).

    Slots are ``gap_seconds`` wide, so longer gaps always span slots and each slot can be reduced to
    its first and last probes. This distributes a long run across all tasks, and the size of the
    per-run sort depends on the run's duration rather than its probe count.
    """
    slot = unix_seconds(floor_timestamp(col("started_at"), gap_seconds * SECOND))
    return _deduplicate_probes(probes, "started_at", *columns).withColumns(
        {"moment": struct("started_at", "probe_id"), "slot": slot}
    )


def _exceeds_gap(earlier: Column, later: Column, gap_seconds: int) -> Column:
    elapsed_micros = unix_micros(later["started_at"]) - unix_micros(
        earlier["started_at"]
    )
    return elapsed_micros > gap_seconds * SECOND


def _is_success() -> Column:
    return col("http_status") == 200


def _has_no_response() -> Column:
    return col("http_status").isNull()


def _responding_zone() -> Column:
    return when(~_has_no_response(), col("server_zone"))
