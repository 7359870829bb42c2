"""DataFrame size estimation, for steps that choose an execution plan based on size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

ROW_BYTES = 8
FIELD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, it is the file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate expression for the in-memory size of rows with this schema."""
    field_sizes = (
        _value_bytes(col(f"`{field.name.replace('`', '``')}`"), field.dataType)
        for field in schema
    )
    return coalesce(F.sum(sum(field_sizes, lit(ROW_BYTES).cast("long"))), lit(0))


def fits_in_memory(df: DataFrame, max_bytes: int) -> bool:
    """Scan the DataFrame to check whether its in-memory size is at most ``max_bytes``.

    The scan stops as soon as the row count alone rules that out, so it is cheap for large tables.
    """
    max_rows = min(max_bytes // (ROW_BYTES + FIELD_BYTES * len(df.columns)), 1 << 30)
    if max_bytes < 0 or df.select(lit(0)).offset(max_rows).take(1):
        return False
    return df.agg(total_bytes(df.schema)).first()[0] <= max_bytes


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Build an expression for the size of a value in bytes, including nested values."""
    if isinstance(data_type, StringType | BinaryType):
        size = octet_length(value)
    elif isinstance(data_type, StructType):
        size = sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            lit(0),
        )
    elif isinstance(data_type, MapType):
        size = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
        size += _value_bytes(map_values(value), ArrayType(data_type.valueType))
    elif not isinstance(data_type, ArrayType):
        return lit(FIELD_BYTES)
    elif isinstance(
        data_type.elementType,
        StringType | BinaryType | StructType | MapType | ArrayType,
    ):
        size = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, element: acc + _value_bytes(element, data_type.elementType),
        )
    else:
        size = array_size(value).cast("long") * 8
    return coalesce(size, lit(0)) + FIELD_BYTES
