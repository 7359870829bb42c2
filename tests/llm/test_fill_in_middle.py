import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pagetide.llm import queries
from pagetide.llm.fill_in_middle import (
    SentinelTokens,
    find_cuts,
    apply_fim_transform,
    invert_fim_transform,
)
from pagetide.llm.skip_list import PROMOTION_FACTOR, SkipList
from tests.helpers import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows

SPLIT_UNIT_PATTERN = "[A-Za-z]+|[^A-Za-z]"


def split_prefix_middle_suffix(
    text: str, *random_values: int
) -> tuple[int, str, str, str]:
    units = re.findall(SPLIT_UNIT_PATTERN, text)
    start, end = sorted(value % (len(units) + 1) for value in random_values)
    return len(units), *map("".join, (units[:start], units[start:end], units[end:]))


def brute_force_fill_in_middle(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).digest()
    *split_hashes, sampling_hash, order_hash = np.frombuffer(
        digest[:16], ">u4"
    ).tolist()
    num_units, prefix, middle, suffix = split_prefix_middle_suffix(text, *split_hashes)
    if not text or re.search("<[PSM]>", text) or sampling_hash % 100 >= 90:
        return doc_id, num_units, "plain", None, None, text, text
    if order_hash % 100 < 20:
        return (
            doc_id,
            num_units,
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            text,
        )
    return (
        doc_id,
        num_units,
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        text,
    )


@pytest.mark.parametrize("count", [0, 1, PROMOTION_FACTOR, 50_000])
def test_skip_list_returns_char_offset_for_every_rank(count):
    widths = np.random.default_rng(count).integers(1, 30, count)
    skip_list = SkipList(widths, seed=count)
    assert skip_list.chars_before(np.arange(count + 1)).tolist() == [
        0,
        *np.cumsum(widths),
    ]
    assert len(skip_list.lanes[-1].units) <= PROMOTION_FACTOR
    for level in skip_list.lanes:
        assert (level.units.sum(), level.chars.sum()) == (count + 1, widths.sum())


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aZ@[`{ é🙂\n"), st.integers(0, 2**32), st.integers(0, 2**32))
    )
)
def test_split_points_fall_on_unit_boundaries_in_any_batch(rows):
    dtypes = (pa.string(), pa.int64(), pa.int64())
    actual = find_cuts(
        *(pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(dtypes))
    )
    expected = [
        (num_units, len(prefix), len(middle))
        for num_units, prefix, middle, _ in (
            split_prefix_middle_suffix(*row) for row in rows
        )
    ]
    assert [tuple(split.values()) for split in actual.to_pylist()] == expected


def test_edge_case_rows_match_brute_force_and_round_trip(spark):
    sentinel_like_texts = ["a <P> b", "<M>", "<<S <P M> ><", "<", "S>"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(sentinel_like_texts * 30, 100),
        (-7, "a negative id"),
    ]
    examples = apply_fim_transform(documents(spark, rows))
    examples = examples.withColumn(
        "text", invert_fim_transform(col("output"), col("form"))
    )
    assert_rows_equal(examples, [brute_force_fill_in_middle(*row) for row in rows])
    assert apply_fim_transform(documents(spark, [])).collect() == []


def test_round_trips_with_custom_sentinels_rates_and_seed(spark):
    sentinels = SentinelTokens("<|pre|>", "<|suf|>", "<|mid|>")
    text = "if a <P> b: print('<|')"
    docs = documents(spark, [(doc_id, text) for doc_id in range(50)])
    examples = apply_fim_transform(
        docs, percent=100, suffix_first_percent=100, seed=7, sentinels=sentinels
    )
    restored = examples.select(
        "form",
        invert_fim_transform(col("output"), col("form"), sentinels).alias("text"),
    )
    assert_rows_equal(restored, [("spm", text)] * 50)


@pytest.mark.parametrize("marks", ["a a b", " a b", "ab bc d", "xx a b", "abc b d"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        SentinelTokens(*marks.split(" ")).check()


def test_plan_has_one_scan_one_udf_call_and_no_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        apply_fim_transform(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (
        plan.count("FileScan") == plan.count("find_cuts") == 1
        and "Exchange" not in plan
    )


def test_sample_query_matches_sql(spark, sample_dir):
    result = queries.infill_examples(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries.INFILL_EXAMPLES_SQL)
