"""Helpers for building small local DataFrames and literal columns."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation, which has a size known to the optimizer and needs no worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def nested_literal(value: dict | list, data_type: str) -> Column:
    """Build a nested value as a single constant; ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
