"""Helpers for reading corpus tables and locating tokenizer files."""

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    translate,
)

from pagetide.operators.joins import HotKeys
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.sizes import estimate_size_bytes
from pagetide.sources.inputs import MIN_SPLIT_BYTES

# Broadcast a table up to this measured size when the join would otherwise shuffle every text.
TEXT_JOIN_BROADCAST_BYTES = 64 << 20


class SaltedRows(Snapshot):
    """A snapshot with a ``_salt`` column that splits each hot ``key`` and is 0 for other keys.

    The salt is derived from a materialized row ID, so it distributes even duplicate rows and is
    stable across reads.
    """

    def __init__(self, rows: DataFrame):
        super().__init__(rows.withColumn("_number", monotonically_increasing_id()))
        hot_keys = HotKeys.sampled(self.rows, ["key"])
        self.rows = hot_keys.salted(self.rows, ["key"], F.hash("_number")).drop(
            "_number"
        )


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema.

    With ``spread``, repartition across all cores if the table is so small that most cores would
    get no input split.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if spread and estimate_size_bytes(df) < num_cores * MIN_SPLIT_BYTES // 2:
        return df.repartition(num_cores, df.columns[0])
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file is read on the machine that submits the job and then sent to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)
