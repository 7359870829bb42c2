"""Build the IP-to-country lookup and find rows that violate the one-country-per-IP constraint."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    map_from_arrays,
    min_by,
    nvl2,
    transform,
    trim,
    try_element_at,
    when,
)

from pagetide.functions.text import fold
from pagetide.operators.joins import skew_aware_join
from pagetide.schemas import REQUEST_LOG
from pagetide.servers import BANNED_COUNTRIES


def first_country_per_address(requests: DataFrame, order_col: str = "id") -> DataFrame:
    """Return ``country`` and ``order_col`` from each IP's earliest row by ``order_col``."""
    # A numeric min needs no sort, so pre-aggregate with it before aggregating strings.
    pairs = requests.groupBy("client_ip", "country").agg(
        F.min(order_col).alias(order_col)
    )
    return pairs.groupBy("client_ip").agg(
        min_by("country", order_col).alias("country"), F.min(order_col).alias(order_col)
    )


def denormalize(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join the lookup's countries onto the request log, dropping rows with an unmatched IP."""
    countries = lookup.select("client_ip", "country")
    joined = skew_aware_join(requests.drop("country"), countries, "client_ip", "inner")
    return joined.select(REQUEST_LOG.names)


def with_country(requests: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Ensure a log of either schema version has ``country``. Migrated logs require ``lookup``."""
    if "country" in requests.columns:
        return requests
    if lookup is None:
        raise ValueError(
            "the log has been migrated, so its address lookup is needed too"
        )
    return denormalize(requests, lookup)


def distinct_address_countries(requests: DataFrame) -> DataFrame:
    """Return the distinct (IP, country) pairs with their counts, ignoring case and accents."""
    pairs = (
        _distinct_country_spellings(requests)
        .groupBy("client_ip", fold(col("country")).alias("folded"))
        .agg(
            F.min("country").alias("country"), F.sum("requests").alias("request_count")
        )
    )
    country_count = count("*").over(Window.partitionBy("client_ip"))
    return pairs.drop("folded").withColumn("countries_of_ip", country_count)


def compute_country_drift(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count requests per country before and after migrating to ``lookup``, and reassignments."""
    earliest_country = first("country").over(
        Window.partitionBy("client_ip").orderBy("first_id")
    )
    known_countries = lookup.select("client_ip", col("country").alias("known"))
    transitions = (
        _distinct_country_spellings(requests)
        .withColumn("earliest", earliest_country)
        .join(known_countries, "client_ip", "left")
        .groupBy(
            col("country").alias("old"), coalesce("known", "earliest").alias("new")
        )
        .agg(F.sum("requests").alias("requests"))
        .withColumn("is_move", fold(col("old")) != fold(col("new")))
    )
    unpivoted = transitions.unpivot(
        ["requests", "is_move"], ["old", "new"], "side", "spelling"
    )
    is_old = col("side") == "old"
    is_reassigned = col("is_move")

    def sum_requests_if(condition: Column) -> Column:
        return F.sum(when(condition, col("requests")).otherwise(0))

    totals = unpivoted.groupBy(fold(col("spelling")).alias("folded")).agg(
        F.min("spelling").alias("country"),
        sum_requests_if(is_old).alias("requests_before"),
        sum_requests_if(~is_old).alias("requests_after"),
        sum_requests_if(is_old & is_reassigned).alias("moved_out"),
        sum_requests_if(~is_old & is_reassigned).alias("moved_in"),
    )
    return totals.drop("folded")


def find_ban_bypasses(
    requests: DataFrame,
    lookup: DataFrame,
    banned_countries: Sequence[str] = BANNED_COUNTRIES,
) -> DataFrame:
    """Summarize served requests that match a banned country by spelling variant or IP lookup."""
    banned_names = lit(list(banned_countries)).cast("array<string>")
    by_folded_name = map_from_arrays(transform(banned_names, fold), banned_names)
    banned_match = try_element_at(by_folded_name, fold(trim("country")))

    served = (
        requests.filter("is_banned = 0")
        .groupBy("client_ip", "country")
        .agg(
            count("*").alias("requests"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
        .withColumn("by_spelling", banned_match)
    )
    ip_matches = lookup.filter("client_ip != ''").select(
        "client_ip", banned_match.alias("by_address")
    )
    candidates = served.join(ip_matches.dropna(), "client_ip", "left").withColumns(
        {
            "banned_country": coalesce("by_spelling", "by_address"),
            "reason": nvl2("by_spelling", lit("spelling"), lit("address")),
        }
    )
    return (
        candidates.filter("banned_country IS NOT NULL")
        .groupBy("client_ip", "banned_country", "reason")
        .agg(
            F.sum("requests").alias("request_count"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
        )
    )


def _distinct_country_spellings(requests: DataFrame) -> DataFrame:
    """Aggregate to one row per IP and exact country spelling, limiting skew from busy gateways."""
    return requests.groupBy("client_ip", "country").agg(
        count("*").alias("requests"), F.min("id").alias("first_id")
    )
