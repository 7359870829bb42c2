"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
row count size place keep_id group_size text_sha256 text_hash guess score lang_pred block ids length
component component_id node other secrets path host key top range cell digest space features _salt
""".split()


def words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "two\tWORDS",
    "It's 42,  naïve  ÉTÉ...\n\n\tYes, (really).\r\n",
    "no  break  　 spaces\u0085 \x1c x \x00 y",
    "文字 混在 текст ΟΔΟΣ 🙂 é ́x İ",
    "we'll've 'd <|endoftext|> a.b,c .,. 12.5",
    "a" * 3001 + "=" * 777 + " " * 300,
    " ".join(words(30_000, seed=1)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(row_dicts, schema)
    return add_conflicting_columns(spark.createDataFrame(table).repartition(partitions))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return one row per edge-case text, plus a duplicate row and a row with a null id."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id here")]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
