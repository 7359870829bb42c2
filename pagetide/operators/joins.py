"""Skew-aware joins between a large fact table and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_in_memory,
    get_shuffle_partitions,
)

# Fraction of rows sampled to detect hot keys. The join itself reads every row.
SAMPLED_SHARE = 0.01
# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_FRACTION = 0.25
# Counts below this could be sampling noise.
MIN_HOT_COUNT = 20
# Salt buckets are hashed to partitions, so they must be small to balance: this many fill one.
SALTS_PER_PARTITION = 32


class KeyCounts(Snapshot):
    """A snapshot with one row per key and the key's frequency in the ``count`` column."""

    def __init__(self, rows: DataFrame):
        super().__init__(rows, total=F.sum("count"), largest=F.max("count"))

    def hot_keys(self, *keys: str) -> "HotKeys":
        """Identify hot keys from the stored counts without triggering another Spark job."""
        counts = self.rows.select(xxhash64(*keys).alias("_key"), "count")
        return HotKeys.among(counts, **self.metrics)


@dataclass(frozen=True)
class HotKeys:
    """The hash and salt bucket count of each hot key; ``parts`` is None if no key is hot.

    At most ``1 / HOT_KEY_FRACTION`` keys per shuffle partition can be hot, regardless of data size.
    """

    parts: DataFrame | None

    @classmethod
    def among(
        cls, counts: DataFrame, total: int | None, largest: int | None
    ) -> "HotKeys":
        avg_partition_rows = (total or 0) / get_shuffle_partitions(counts.sparkSession)
        hot_threshold = max(avg_partition_rows * HOT_KEY_FRACTION, MIN_HOT_COUNT)
        if (largest or 0) <= hot_threshold:
            return cls(None)
        num_salts = ceil(
            col("count") / hot_threshold * HOT_KEY_FRACTION * SALTS_PER_PARTITION
        )
        return cls(
            counts.filter(col("count") > hot_threshold).select(
                "_key", num_salts.alias("_parts")
            )
        )

    @classmethod
    def sampled(cls, facts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        sample = facts.select(xxhash64(*keys).alias("_key")).sample(
            SAMPLED_SHARE, seed=0
        )
        count = col("count")
        # The rollup adds the grand total as a row with a null key.
        frequent_keys = Snapshot(
            sample.rollup("_key").count().filter(count > MIN_HOT_COUNT),
            total=F.max(count),
            largest=F.max(when(col("_key").isNotNull(), count)),
        )
        hot = cls.among(frequent_keys.rows, **frequent_keys.metrics)
        if hot.parts is None:
            frequent_keys.discard()
        return hot

    def salted(
        self, rows: DataFrame, keys: Sequence[str], salt_source: Column
    ) -> DataFrame:
        """Add a ``_salt`` column: ``salt_source`` modulo the key's number of salt buckets."""
        salt = pmod(salt_source, "_parts")
        return self._with_parts(rows, keys).withColumn("_salt", salt).drop("_parts")

    def copied(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        salts = explode(sequence(lit(0), col("_parts") - 1))
        return self._with_parts(rows, keys).withColumn("_salt", salts).drop("_parts")

    def _with_parts(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self.parts is None:
            return rows.withColumn("_parts", lit(1))
        hashed = rows.withColumn("_key", xxhash64(*keys))
        joined = hashed.join(broadcast(self.parts), "_key", "left").drop("_key")
        return joined.withColumn("_parts", coalesce("_parts", lit(1)))


NO_HOT_KEYS = HotKeys(None)


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame | Snapshot,
    on: str | Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles key skew in ``facts``.

    The lookup is broadcast if it fits within ``broadcast_bytes``, which defaults to the session's
    ``spark.sql.autoBroadcastJoinThreshold``. A snapshot's size is already known; a DataFrame's
    comes from the optimizer's estimate, falling back to a measurement. Larger lookups use
    :func:`salted_join`. Given a snapshot and ``hot``, the join triggers no extra Spark job;
    otherwise either side may be read twice, so both should be cheap to scan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    broadcast_threshold = get_broadcast_threshold(facts.sparkSession)
    if broadcast_bytes is not None and broadcast_threshold >= 0:
        broadcast_threshold = broadcast_bytes
    if isinstance(lookup, Snapshot):
        if lookup.bytes <= broadcast_threshold:
            return facts.join(broadcast(lookup.rows), keys, how)
        # Without the hint, Spark might still broadcast the lookup based on its smaller file size.
        return salted_join(facts, lookup.rows.hint("merge"), keys, how, hot)
    if broadcast_bytes is None and estimate_size_bytes(lookup) <= broadcast_threshold:
        return facts.join(lookup, keys, how)
    if fits_in_memory(lookup, broadcast_threshold):
        return facts.join(broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, hot)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    Only the lookup rows of hot keys are replicated, once per salt bucket.
    """
    hot = hot or HotKeys.sampled(facts, keys)
    if hot.parts is None:
        return facts.join(lookup, keys, how)
    # One non-key column distinguishes most rows of a key, and the input partition ID spreads even
    # duplicate rows. Unlike a random salt, both are deterministic across task retries.
    salt_cols = [name for name in facts.columns if name not in keys][:1]
    salted = hot.salted(facts, keys, F.hash(spark_partition_id(), *salt_cols))
    return salted.join(hot.copied(lookup, keys), [*keys, "_salt"], how).drop("_salt")
