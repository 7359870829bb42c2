"""URL allowlists and blocklists as a sort-merge range join, using only DataFrame functions.

The sort key of 'www.example.com/en/' is 'com.example.www//en/'. A rule covers the interval of keys
prefixed by its own key, and these intervals nest. Each URL produces one lookup key per enclosing
domain. Lookup keys and interval boundaries are sorted together, and a sweep-line pass matches each
lookup key to the innermost rule that contains it.

Both tables can be arbitrarily large. The sweep runs over evenly sized range partitions, so a skewed
host is split across tasks, and only one row per partition is broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    last,
    least,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from pagetide.llm.tables import ascii_lower
from pagetide.operators.joins import KeyCounts, skew_aware_join
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.schemas import STRING, schema_of

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = schema_of(verdict=STRING, host=STRING, path=STRING)

URL_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
MAX_KEY_SENTINEL = b"\xff"


def parse_rules(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Rules from lines such as 'block example.com/en/'."""
    rules = []
    for line in lines:
        verdict, target = line.split()
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must begin with '{ALLOW}' or '{BLOCK}': {line!r}")
        host, slash, path = target.partition("/")
        rules.append((verdict, host, slash + path))
    return create_local_df(spark, rules, RULE_SCHEMA)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host is the part of ``url`` from the first '://' up to '/', '?' or '#', with A-Z lowercased.
    The path continues up to '?' or '#'. Both are empty if the URL is null or has no '://'.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains by path prefix.
    The longest rule takes precedence, with ties broken by the longer host. If a rule is listed with
    both verdicts, block wins. Rules without a host or verdict are ignored, and a null path matches
    every path. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Duplicate rows and null IDs are processed like any other row, and URLs are never truncated.
    Other columns are dropped, and empty input produces an empty result.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, URL_HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, URL_HOST_PATH_PATTERN, 2).alias("path"),
    )
    join_keys = ["host", "path"]
    url_counts = KeyCounts(parsed.groupBy(join_keys).count())
    with Snapshot(
        _normalize_rules(rules), depth=F.max(size(_reversed_host_labels("host")))
    ) as normalized:
        lookup_keys = _build_lookup_keys(
            url_counts.rows, normalized.metrics["depth"] or 1
        )
        lookup_results = _match_rules_by_sweep(
            _build_rule_boundaries(normalized.rows), lookup_keys
        )
    matches = lookup_results.filter(col("top.rule").isNotNull())
    best_matches = Snapshot(matches.groupBy(join_keys).agg(F.max("top").alias("top")))
    return skew_aware_join(
        parsed, best_matches, join_keys, hot=url_counts.hot_keys(*join_keys)
    ).select(
        "page_id",
        *join_keys,
        "top.rule",
        coalesce("top.verdict", lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    keys = ascii_lower(col("host")).alias("host"), coalesce("path", lit("")).alias(
        "path"
    )
    return valid_rules.groupBy(*keys).agg(F.max("verdict").alias("verdict"))


def _build_lookup_keys(urls: DataFrame, max_rule_depth: int) -> DataFrame:
    """Explode each URL into one ``key`` per enclosing domain, up to ``max_rule_depth`` labels."""
    labels = _reversed_host_labels("host")
    depths = sequence(lit(1), least(size(labels), lit(max_rule_depth)))
    keys = transform(depths, lambda depth: _key(F.slice(labels, 1, depth)))
    return urls.select("host", "path", explode(keys).alias("key"))


def _build_rule_boundaries(rules: DataFrame) -> DataFrame:
    """Return each interval boundary ``key`` with the innermost rule active after it, as ``top``.

    Nested intervals are modeled as a stack. Its height is the running sum of pushes and pops, and
    its top is the last rule pushed at that height. For an empty stack, ``top.rule`` is null.
    """
    key = _key(_reversed_host_labels("host"))
    rule = concat("host", "path")
    ranked_rule = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    endpoints = array(
        struct(key.alias("key"), lit(1).alias("step")),
        struct(concat(key, lit(MAX_KEY_SENTINEL)).alias("key"), lit(-1).alias("step")),
    )
    events = _partition_by_range(
        rules.select(ranked_rule.alias("own"), inline(endpoints)), "key"
    )

    totals = events.groupBy("range").agg(F.sum("step").alias("step"))
    offsets = totals.select(
        "range", F.sum("step").over(_preceding_ranges_window()).alias("below")
    )
    height = coalesce("below", lit(0)) + F.sum("step").over(_running_window("key"))
    with_height = events.join(broadcast(offsets), "range").withColumn("height", height)

    empty_rule = from_json(lit("{}"), events.schema["own"].dataType)
    top = when(col("step") == 1, col("own")).when(col("height") == 0, empty_rule)
    boundaries = with_height.select("height", "key", top.alias("top"))
    return _forward_fill(boundaries, "height", "key").drop("height")


def _match_rules_by_sweep(boundaries: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Add the active ``top`` to each lookup key. Boundaries have null hosts, so they sort first."""
    merged = boundaries.unionByName(lookup_keys, allowMissingColumns=True)
    return _forward_fill(merged, "key", "host").filter(col("host").isNotNull())


def _forward_fill(rows: DataFrame, *order_by: str) -> DataFrame:
    """Fill each null ``top`` with the last non-null value, across range partitions."""
    partitioned = _partition_by_range(rows, *order_by)
    non_null = partitioned.filter(col("top").isNotNull())
    last_values = non_null.groupBy("range").agg(
        max_by("top", struct(*order_by)).alias("top")
    )
    last_values = (
        partitioned.select("range")
        .distinct()
        .join(broadcast(last_values), "range", "left")
    )
    carried = last_values.select(
        "range", last("top", True).over(_preceding_ranges_window()).alias("carried")
    )
    top = coalesce(last("top", True).over(_running_window(*order_by)), "carried")
    return (
        partitioned.join(broadcast(carried), "range")
        .withColumn("top", top)
        .select(rows.columns)
    )


def _partition_by_range(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows, add the partition ID as ``range``, and materialize to pin it."""
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    return Snapshot(partitioned).rows


def _running_window(*order_by: str):
    return (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_ranges_window():
    """Return an unpartitioned window over all preceding ranges.

    Intended for tables with one row per range, so at most one row per shuffle partition.
    """
    return Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)


def _reversed_host_labels(host_col: str) -> Column:
    return reverse(split(host_col, r"\."))


def _key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("/"), "path").cast("binary")
