"""Batch and streaming readers for the standard input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetide.runtime.sizes import estimate_size_bytes
from pagetide.schemas import TABLES

# Spark's default minimum input split size.
MIN_SPLIT_BYTES = 4 << 20
# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder.

    Set ``spread`` for expensive per-row work: it repartitions the table across all cores if it is
    so small that most would get no input split. Larger tables are never repartitioned.
    """
    df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if spread and estimate_size_bytes(df) < num_cores * MIN_SPLIT_BYTES // 2:
        return df.repartition(num_cores, TABLES[name].names[0])
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    # The file source accepts a folder or a glob but not a single file; braces make the path a glob.
    return stream_folder(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, at most ``batch_bytes`` per micro-batch."""
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
