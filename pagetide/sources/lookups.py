"""Sorted lookup tables with file pruning, so that looking up a few keys reads only a few files.

Each file is a *segment* covering a contiguous key range. Its min and max keys (fence pointers)
identify the only segment that could contain a key. Its Bloom filter then rejects most absent keys,
such as names guessed by bots. The filter is blocked: all bits for a key fall in one 64-bit word, so
it is stored as a table of words, built with an aggregation and probed with an equi-join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    call_function,
    ceil,
    col,
    collect_set,
    get,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.runtime.folders import Folder
from pagetide.runtime.literals import create_local_df, nested_literal
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.session import run_concurrently
from pagetide.schemas import INT, LONG, schema_of

SEGMENT_ROWS = 250_000
# Caps the number of fence pointers embedded in a query plan. At the cap, segments grow instead.
MAX_SEGMENTS = 1 << 15
# Allocating 16 bits per key and setting 5 gives a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5

_BLOOM_FILTER_SCHEMA = schema_of(word=LONG, bits=LONG, segment=INT)


class SortedLookup:
    """A lookup table with a unique string ``key``, stored in a folder by :meth:`write`."""

    def __init__(self, folder: Folder, schema: StructType, key: str):
        self.folder = folder
        self.schema = schema
        self.key = key
        fences_df = folder.spark.read.parquet((folder / "fences").path).orderBy(
            "segment"
        )
        self._fences = [fence.asDict() for fence in fences_df.collect()]

    @staticmethod
    def write(
        df: DataFrame, key: str, folder: Folder, segment_rows: int = SEGMENT_ROWS
    ) -> None:
        """Write the rows as sorted segments, each with fence pointers and a Bloom filter."""
        spark = df.sparkSession
        count = min(df.count() // segment_rows + 1, MAX_SEGMENTS)
        ranged_df = df.repartitionByRange(count, key).withColumn(
            "segment", spark_partition_id()
        )
        sorted_df = ranged_df.sortWithinPartitions("segment", key)
        sorted_df.write.partitionBy("segment").parquet((folder / "rows").path)

        stored_df = spark.read.schema(ranged_df.schema).parquet((folder / "rows").path)
        num_words = ceil(F.count("*") / KEYS_PER_WORD).alias("words")
        key_bounds = F.min(key).alias("first"), F.max(key).alias("last")
        with Snapshot(
            stored_df.groupBy("segment").agg(*key_bounds, num_words)
        ) as fences:
            keys_df = skew_aware_join(
                stored_df, fences, "segment", "inner", hot=NO_HOT_KEYS
            )
            filters_df = keys_df.groupBy("segment", _word(key)).agg(
                bit_or(_bloom_mask(key)).alias("bits")
            )
            filter_writer = filters_df.repartition("segment").write.partitionBy(
                "segment"
            )
            run_concurrently(
                spark,
                lambda: filter_writer.parquet((folder / "filters").path),
                lambda: fences.rows.write.parquet((folder / "fences").path),
            )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the segments that may contain one of the distinct keys in ``keys_df``."""
        probes_df = self._fenced(keys_df)
        if segments := _collect_segment_ids(probes_df):
            filters_df = self._read("filters", _BLOOM_FILTER_SCHEMA, segments)
            joined_df = probes_df.select("*", _word(self.key)).join(
                filters_df, ["segment", "word"]
            )
            mask = _bloom_mask(self.key)
            segments = _collect_segment_ids(
                joined_df.filter(col("bits").bitwiseAND(mask) == mask)
            )
        return self._read("rows", self.schema, segments).select(self.schema.names)

    def _fenced(self, keys_df: DataFrame) -> DataFrame:
        """Find each key's ``segment`` by binary search, dropping keys outside all key ranges."""
        fence_type = (
            "array<struct<segment: int, first: string, last: string, words: long>>"
        )
        fences = nested_literal(self._fences, fence_type)
        key = col(self.key)
        strides = [
            1 << power for power in reversed(range(len(self._fences).bit_length() + 1))
        ]

        def advance(idx: Column, stride: Column) -> Column:
            return when(
                get(fences, idx + stride)["first"] <= key, idx + stride
            ).otherwise(idx)

        fence_index = aggregate(lit(strides), lit(0), advance)
        candidates_df = keys_df.select(key, inline(array(get(fences, fence_index))))
        return candidates_df.filter(key.between(col("first"), col("last")))

    def _read(
        self, name: str, schema: StructType, segments: Sequence[int]
    ) -> DataFrame:
        if not segments:
            return create_local_df(self.folder.spark, [], schema)
        root = (self.folder / name).path
        reader = self.folder.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/segment={segment}" for segment in segments))


def _collect_segment_ids(df: DataFrame) -> list[int]:
    return df.agg(collect_set("segment")).first()[0]


def _word(key: str) -> Column:
    return pmod(xxhash64(key), col("words")).alias("word")


def _bloom_mask(key: str) -> Column:
    offsets = (
        shiftright(F.hash(key), 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
