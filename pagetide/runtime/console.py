"""Console output for DataFrames of any size."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def print_lines(df: DataFrame, line_expr: Column) -> None:
    """Print ``line_expr`` for each row, in row order and without truncation.

    Tasks concatenate their lines into compressed blocks. The driver fetches one partition at a
    time and decompresses only the block being printed.
    """
    lines = df.select(concat_ws("", line_expr, lit("\n")).cast("binary").alias("line"))
    for size, block in lines.mapInArrow(
        _compress_batches, "size long, block binary"
    ).toLocalIterator():
        text = pa.decompress(block, size, "zstd", asbytes=True).decode(errors="replace")
        print(text, end="", flush=True)


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = b"".join(batch["line"].to_pylist())
        block = pa.compress(text, "zstd", asbytes=True)
        yield pa.record_batch({"size": [len(text)], "block": [block]})
