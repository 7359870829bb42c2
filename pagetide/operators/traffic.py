"""Reports on the stored request and error logs.

Client attributes are free text, so grouping is case- and accent-insensitive. Each group is
labeled with its lexicographically smallest raw value.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    nullif,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from pagetide.functions.text import fold, default_if_empty
from pagetide.functions.timestamps import to_utc_date
from pagetide.operators.alerts import parse_valid_alerts
from pagetide.operators.ranking import numbered, top
from pagetide.runtime.scratch import Snapshot

DIMENSIONS = ("country", "gender", "age", "income")
# Number of top groups per dimension in the standard reports; None means no limit.
REPORT_LIMITS = {"gender": None, "country": 5, "age": 1, "income": 1}
UNKNOWN_LABEL = "(unknown)"

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def group_counts(
    requests: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return ``request_count``, ``banned_count`` and ``served_count`` per dimension and group.

    Raw values of all dimensions are counted in one scan; only the aggregated rows are normalized.
    """
    raw_counts = (
        requests.unpivot("is_banned", list(dimensions), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("request_count"),
            count_if(col("is_banned") == 1).alias("banned_count"),
            count_if(col("is_banned") == 0).alias("served_count"),
        )
    )
    return merge_group_counts(raw_counts.withColumn("folded", fold(col("label"))))


def merge_group_counts(counts: DataFrame) -> DataFrame:
    """Sum :func:`group_counts` rows by dimension and normalized label."""
    totals = [
        F.sum(name).alias(name)
        for name in ("request_count", "banned_count", "served_count")
    ]
    return counts.groupBy("dimension", "folded").agg(
        F.min("label").alias("label"), *totals
    )


def outcome_counts(requests: DataFrame) -> DataFrame:
    """Return one row of ``successful`` and ``unsuccessful`` counts, both null for an empty log."""
    return requests.agg(
        F.sum((col("is_banned") == 0).cast("int")).alias("successful"),
        F.sum((col("is_banned") == 1).cast("int")).alias("unsuccessful"),
    )


def banned_count(requests: DataFrame) -> DataFrame:
    """Return one row with the number of requests from banned countries."""
    return requests.filter("is_banned = 1").agg(F.count("*").alias("banned_count"))


def top_groups(requests: DataFrame, dimension: str, k: int | None = None) -> DataFrame:
    """Return ``place``, ``label`` and ``request_count`` for the top ``k`` groups (all if None)."""
    return _rank_groups(group_counts(requests, [dimension]), k)


def standard_reports(
    requests: DataFrame, limits: Mapping[str, int | None] = REPORT_LIMITS
) -> DataFrame:
    """Report outcomes, banned requests and the top groups per dimension in one scan of the log."""
    counts = Snapshot(group_counts(requests, list(limits))).rows
    groups = {name: counts.filter(col("dimension") == name) for name in limits}

    def build_row(report: str, rank: int, label: str, count: Column) -> Column:
        return struct(lit(report), lit(rank), lit(label), count)

    # Each dimension covers the whole log, so any one of them can supply the totals.
    served = F.sum("served_count")
    banned = F.sum("banned_count")
    totals = next(iter(groups.values())).select(
        inline(
            array(
                build_row("outcome", 1, "successful", served),
                build_row("outcome", 2, "unsuccessful", banned),
                build_row("banned", 1, "banned", coalesce(banned, lit(0))),
            )
        ).alias("report", "place", "label", "request_count")
    )
    rankings = [
        _rank_groups(groups[name], k).withColumn("report", lit(name))
        for name, k in limits.items()
    ]
    return reduce(DataFrame.unionByName, rankings, totals)


def country_audience(requests: DataFrame) -> DataFrame:
    """Return request, banned and distinct IP counts and the top demographic groups per country."""
    demographics = ("gender", "age", "income")
    dimension = col("dimension")
    raw_value = col("spelling")
    raw_counts = (
        requests.unpivot(
            ["country", "is_banned"],
            [*demographics, "client_ip"],
            "dimension",
            "spelling",
        )
        .groupBy("country", "dimension", "spelling")
        .agg(
            F.count("*").alias("requests"),
            count_if(col("is_banned") == 1).alias("banned"),
        )
    )
    is_ip = dimension == "client_ip"
    groups = raw_counts.groupBy(
        fold(col("country")).alias("folded_country"),
        "dimension",
        when(is_ip, raw_value).otherwise(fold(raw_value)).alias("folded"),
    ).agg(
        F.min("country").alias("country"),
        F.min("spelling").alias("spelling"),
        F.sum("requests").alias("requests"),
        F.sum("banned").alias("banned"),
    )
    sort_key = struct(-col("requests"), raw_value)
    top_values = [
        F.min(when(dimension == name, sort_key))["spelling"].alias(f"top_{name}")
        for name in demographics
    ]
    audiences = groups.groupBy("folded_country").agg(
        F.min("country").alias("country"),
        F.sum(when(is_ip, col("requests"))).alias("request_count"),
        F.sum(when(is_ip, col("banned"))).alias("banned_count"),
        count_if(is_ip & (raw_value != "")).alias("distinct_ips"),
        *top_values,
    )
    return audiences.drop("folded_country")


def daily_outcomes(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Count requests by UTC day and outcome. Banned requests are in both logs but count once."""
    log_date = to_utc_date(col("created_at")).alias("log_date")
    combined = requests.select(log_date, "is_banned").unionByName(
        errors.select(log_date, "error_code"), allowMissingColumns=True
    )
    outcomes = {
        "served": "is_banned = 0",
        "forbidden": "is_banned = 1",
        "bad_request": "error_code = 400",
        "not_found": "error_code = 404",
        "server_error": "error_code = 500",
    }
    counts = combined.groupBy("log_date").agg(
        *[count_if(expr(predicate)).alias(name) for name, predicate in outcomes.items()]
    )
    return counts.withColumn(
        "success_rate", try_divide("served", sum(map(col, outcomes)))
    )


def reconcile_banned_requests(
    requests: DataFrame, errors: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return days and paths whose banned request counts differ across the two logs and the queue.

    Alerts without a raw path come from servers that keep no logs, so they are excluded.
    """
    alerts = (
        parse_valid_alerts(messages)
        .filter(col("file_requested").startswith("/"))
        .select("message_id", "published_at", "file_requested")
        .distinct()
        .toDF("message_id", "created_at", "requested_file")
    )
    sources = {
        "logged_count": requests.filter("is_banned = 1"),
        "error_count": errors.filter("error_code = 403"),
        "alert_count": alerts,
    }
    log_date = to_utc_date(col("created_at")).alias("log_date")
    tagged_sources = [
        df.select(log_date, "requested_file", lit(name).alias("source"))
        for name, df in sources.items()
    ]
    return (
        reduce(DataFrame.union, tagged_sources)
        .groupBy("log_date", "requested_file")
        .agg(*[count_if(col("source") == name).alias(name) for name in sources])
        .filter("logged_count != error_count OR error_count != alert_count")
    )


def approx_distinct_clients(requests: DataFrame) -> DataFrame:
    """Estimate distinct IP and path counts per day, per week and overall.

    Daily HyperLogLog sketches are built in one scan, then merged for longer periods.
    """
    # Sketches ignore empty strings. That is intended for IPs; paths are hashed so empty ones count.
    daily_sketches = requests.groupBy(to_utc_date(col("created_at")).alias("day")).agg(
        F.count("*").alias("requests"),
        hll_sketch_agg(nullif("client_ip", lit("")), _SKETCH_BITS).alias("ips"),
        hll_sketch_agg(xxhash64("requested_file"), _SKETCH_BITS).alias("paths"),
    )
    period_starts = [
        col("day"),
        date_sub("day", weekday("day")).alias("week"),
        lit(None).cast("date").alias("all"),
    ]
    periods = daily_sketches.unpivot(
        daily_sketches.columns, period_starts, "period_kind", "start"
    )
    estimates = periods.groupBy("period_kind", "start").agg(
        coalesce("start", F.min("day")).alias("period_start"),
        F.sum("requests").alias("request_count"),
        _estimate_distinct_count(hll_union_agg("ips")).alias("approx_ips"),
        _estimate_distinct_count(hll_union_agg("paths")).alias("approx_paths"),
    )
    return estimates.drop("start")


def daily_log_stats(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, ID range and latest timestamp per log and UTC day."""
    tagged_logs = [
        df.select(lit(name).alias("table_name"), "id", "created_at")
        for name, df in logs.items()
    ]
    return (
        reduce(DataFrame.union, tagged_logs)
        .groupBy("table_name", to_utc_date(col("created_at")).alias("log_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself; without a union, its estimate depends on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _rank_groups(groups: DataFrame, k: int | None) -> DataFrame:
    order_by = [desc("request_count"), "label"]
    counts = groups.select("dimension", "label", "request_count")
    ranked = (
        numbered(counts, ["dimension"], order_by)
        if k is None
        else top(counts, k, order_by)
    )
    label = default_if_empty(col("label"), UNKNOWN_LABEL).alias("label")
    return ranked.select(col("place").cast("int"), label, "request_count")
