"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed.
Scaling from n to n + 1 shards reassigns about 1 / (n + 1) of the rows, all to the new shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from pagetide.llm.tables import SaltedRows
from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.sizes import get_shuffle_partitions

# Linear congruential generator multiplier from the paper.
LCG_MULTIPLIER = np.uint64(2862933555777941757)
# Shards are split into cells (hash ranges) for row numbering, about this many per shuffle partition.
CELLS_PER_PARTITION = 8


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID for each unsigned 64-bit key, in about ``ln(num_shards)`` jumps."""
    shard_ids = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    while active_indices.size:
        keys = keys * LCG_MULTIPLIER + 1
        next_shard_ids = (
            (shard_ids[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shard_ids < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shard_ids[in_range]
    return shard_ids.astype(np.int32)


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the key's zero-based shard ID.

    Keys are hashed as strings, so 7 and '7' map to the same shard. Null is a valid key.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(_stable_hash(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving a deterministic pseudorandom order. Rows with the same
    key, including duplicates and null keys, share a shard and have no defined relative order.
    Existing ``shard`` and ``slot`` columns are overwritten. Text content does not affect the
    assignment, and empty input produces empty output.

    No task sorts an entire shard or hot key. Each numbers a hash range or a salted subset of a hot
    key, offset by the cumulative count of preceding rows.
    """
    df = df.drop("shard", "slot")
    cells_per_shard = (
        CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) / num_shards
    )
    cell_bits = max(1, math.ceil(math.log2(cells_per_shard)))
    keyed_df = df.select(
        struct("*").alias("row"),
        shard_for_key(col(key), num_shards).alias("shard"),
        _stable_hash(col(key)).alias("key"),
    )
    salted_df = SaltedRows(keyed_df).rows.withColumn(
        "range", shiftright("key", 64 - cell_bits)
    )
    cell_cols = ["shard", "range", "_salt"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range", "_salt")
    )
    counts_df = salted_df.groupBy(cell_cols).count()
    cell_offsets = Snapshot(
        counts_df.select(*cell_cols, (cumulative_count - col("count")).alias("start"))
    )
    cell_window = Window.partitionBy(cell_cols).orderBy("key", col("row")[key])
    return skew_aware_join(
        salted_df, cell_offsets, cell_cols, "inner", hot=NO_HOT_KEYS
    ).select(
        "row.*",
        "shard",
        (col("start") + row_number().over(cell_window) - 1).alias("slot"),
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``.

    Rows with the same key, including duplicates and null keys, move together. Existing ``shard``
    and ``new_shard`` columns are overwritten, and empty input produces empty output.
    """
    shard_cols = {
        "shard": shard_for_key(col(key), num_shards),
        "new_shard": shard_for_key(col(key), new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet files to a new directory, partitioned as ``shard=N``.

    Large shards are split across write tasks. All rows are written, including duplicates and null
    keys. An existing ``shard`` column is overwritten, and empty shards have no directory.
    """
    sharded_df = df.withColumn("shard", shard_for_key(col(key), num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _stable_hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))
