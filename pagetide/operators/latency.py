"""Per-stage latency of GET requests. Missing durations are excluded rather than treated as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
)

from pagetide.functions.timestamps import HOUR, floor_timestamp
from pagetide.operators.quantiles import summarize
from pagetide.operators.records import NANOS_PER_MILLI, STAGES
from pagetide.operators.requests import is_get, deduplicate_requests, with_backend
from pagetide.runtime.scratch import Snapshot

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def latency_by_zone(raw: DataFrame, backends: DataFrame) -> DataFrame:
    """Compute the count, mean, maximum and exact percentiles of latency per zone and stage."""
    stage_durations = Snapshot(
        _stage_durations(with_backend(raw, backends), col("zone").alias("server_zone"))
    )
    unpivoted = (
        stage_durations.rows.unpivot("server_zone", list(STAGES), "stage", "nanos")
        .filter("nanos IS NOT NULL")
        .withColumn("millis", col("nanos") / NANOS_PER_MILLI)
    )
    group_cols = ["server_zone", "stage"]
    return summarize(unpivoted, group_cols, "millis", PERCENTILES).select(
        *group_cols,
        col("count").alias("sample_count"),
        col("mean").alias("mean_ms"),
        *PERCENTILES,
        col("max").alias("max_ms"),
    )


def approx_hourly_latency(raw: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate latency percentiles per UTC hour and stage using bounded-size quantile sketches."""

    def aggregate_stage(stage: str) -> Column:
        millis = col(stage) / NANOS_PER_MILLI
        estimates = percentile_approx(
            millis, list(PERCENTILES.values()), int(1 / rank_error)
        )
        return struct(
            lit(stage).alias("stage"),
            count(stage).alias("sample_count"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )

    return (
        _stage_durations(
            raw, floor_timestamp(col("received_at"), HOUR).alias("hour_start")
        )
        .groupBy("hour_start")
        .agg(array(*map(aggregate_stage, STAGES)).alias("stages"))
        .select("hour_start", inline("stages"))
        .filter("sample_count > 0")
    )


def _stage_durations(raw: DataFrame, group_col: Column) -> DataFrame:
    duration_cols = [col(f"{stage}_ns").alias(stage) for stage in STAGES]
    return deduplicate_requests(raw.filter(is_get()), group_col, *duration_cols).drop(
        "request_id"
    )
