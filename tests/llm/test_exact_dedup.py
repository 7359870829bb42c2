from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from pagetide.llm import exact_dedup, queries
from pagetide.runtime.scratch import Snapshot
from tests.helpers import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows

SKEWED_ROWS = [
    (100 + n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(3000)
]
CASES = {
    "odd": [*make_edge_case_rows(), (None, "hot"), (3097, "hot"), *SKEWED_ROWS],
    "empty": [],
}


def expected_duplicate_flags(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        yield from (
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        )


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("heavy_share", [0.0005, 0.1])
def test_keeps_max_id_per_text(spark, case, heavy_share):
    docs = documents(spark, CASES[case])
    expected = list(expected_duplicate_flags(CASES[case]))
    assert_rows_equal(
        exact_dedup.mark_exact_duplicates(docs, heavy_share=heavy_share), expected
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs, heavy_share)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "keep_id"),
        {(row[1], "keep_id") for row in expected},
    )


def test_small_sketch_finds_only_heavy_hitters_with_exact_counts(spark):
    id_col = col("id")
    text = when(id_col % 3 == 0, -1).when(id_col % 75 == 1, -2).otherwise(id_col)
    digest = sha2(text.cast("string"), 256).alias("text_sha256")
    digests = Snapshot(spark.range(60_000).select(id_col.alias("doc_id"), digest))
    heavy_hitters = exact_dedup.find_heavy_hitters(digests, F.max, heavy_share=0.01)
    assert_rows_equal(
        heavy_hitters.drop("text_sha256"), [(59_997, 20_000), (59_926, 800)]
    )


def test_sample_query_matches_sql_without_python_udfs(spark, sample_dir):
    result = queries.exact_copy_groups(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries.EXACT_COPY_GROUPS_SQL)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
