"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in _to_arrow(table).columns], strict=True)
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding errors."""
    actual_rows, expected_rows = (
        sorted(rows, key=_row_sort_key)
        for rows in (collect_rows(actual), map(tuple, expected))
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    actual_table = _to_arrow(actual)
    expected_table = run_sql(data_dir, statement)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, collect_rows(expected_table))


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for checking that a rerun changed nothing."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [
        getattr(v, "isoformat", v.__repr__)() for v in row if not isinstance(v, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-15)
    return first == second
