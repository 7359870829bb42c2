"""Sessionize the request log into visits and compute cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from pagetide.functions.timestamps import floor_timestamp, to_utc_date
from pagetide.operators.joins import KeyCounts, skew_aware_join

VISIT_GAP = timedelta(minutes=30)


def sessionize_visits(requests: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per visit, splitting each IP's requests on inactivity longer than ``gap``.

    Requests are bucketed into time slots of length ``gap``, so each slot belongs to one visit.
    Slots are pre-aggregated, so the window sorts only one row per slot even for high-volume IPs.
    """
    gap_micros = gap // timedelta(microseconds=1)
    slot = floor_timestamp(col("created_at"), max(gap_micros, 1)).alias("slot")
    bucketed = requests.filter("client_ip != ''").select("*", slot)
    event = struct("created_at", "id", "requested_file")
    slots = bucketed.groupBy("client_ip", "slot").agg(
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        count("*").alias("count"),
        count_if(col("is_banned") == 1).alias("banned"),
    )
    client_window = Window.partitionBy("client_ip").orderBy("slot")
    prev_end_micros = lag(unix_micros("last.created_at")).over(client_window)
    idle_micros = unix_micros("first.created_at") - prev_end_micros
    visit_start_id = when(
        coalesce(idle_micros > gap_micros, lit(True)), col("first.id")
    )
    slots = KeyCounts(
        slots.withColumn("first_id", visit_start_id).withColumn(
            "first_id", F.last("first_id", ignorenulls=True).over(client_window)
        )
    )

    slot_key = ["client_ip", "slot"]
    visit_key = ["client_ip", "first_id"]
    joined = skew_aware_join(
        bucketed.select(*slot_key, "requested_file"),
        slots.select(*slot_key, "first_id"),
        slot_key,
        "inner",
        hot=slots.hot_keys(*slot_key),
    )
    paths = joined.groupBy(visit_key).agg(
        count_distinct("requested_file").alias("distinct_paths")
    )
    first, last = F.min("first"), F.max("last")
    visits = slots.rows.groupBy(visit_key).agg(
        first["created_at"].alias("started_at"),
        last["created_at"].alias("ended_at"),
        first["requested_file"].alias("entry_path"),
        last["requested_file"].alias("exit_path"),
        F.sum("count").alias("request_count"),
        F.sum("banned").alias("banned_count"),
    )
    return visits.join(paths, visit_key)


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Compute retention by ``weeks_later`` for each cohort of IPs first served in the same week.

    Weeks begin on Monday in UTC. Week 0 contains the whole cohort, and weeks with no returning
    clients have no row. Banned requests and those without an IP are excluded. Partial aggregation
    reduces each IP to its set of weeks, so high-volume gateway IPs do not skew the shuffle.
    """
    week = trunc(to_utc_date(col("created_at")), "week")
    served = requests.filter("is_banned = 0 AND client_ip != ''")
    clients = served.groupBy("client_ip").agg(collect_set(week).alias("weeks"))
    activity = clients.select(array_min("weeks"), explode("weeks")).toDF(
        "first_week", "week"
    )
    weeks_later = (datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = activity.groupBy("first_week", weeks_later).agg(
        count("*").alias("client_count")
    )
    cohort_size = F.max("client_count").over(Window.partitionBy("first_week"))
    cohorts = counts.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn("return_share", col("client_count") / col("cohort_size"))
