import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pagetide.llm import jaccard_join, queries, shingle_sets
from pagetide.llm.jaccard_join import JaccardJoin
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    compute_component_ids,
    words,
)


def make_shingles(text: str | None, size: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return {b" ".join(tokens[start : start + size]) for start in starts}


def brute_force_jaccard_join(rows, size: int, threshold: float):
    """Return the expected groups and all matching pairs with their Jaccard similarity."""
    min_similarity = Fraction(str(threshold))
    shingles_by_id = {
        doc_id: make_shingles(text, size) for doc_id, text in rows if doc_id is not None
    }
    edges = {}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingles_by_id.items()), 2
    ):
        if left and right and 0.4 < len(left) / len(right) < 2.5:
            overlap = len(left & right)
            if (
                overlap
                and (similarity := Fraction(overlap, len(left | right)))
                >= min_similarity
            ):
                edges[left_id, right_id] = float(similarity)
    component_ids = compute_component_ids(shingles_by_id, edges)
    return [
        (doc_id, len(shingles_by_id[doc_id]), component_ids[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    ], edges


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate randomly edited copies of texts, with many pairs above and below any threshold."""
    rng = random.Random(seed)
    texts = [words(rng.randint(5, 120), seed + n, vocabulary=40) for n in range(8)]
    while len(texts) < 350:
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(edited))
            inserted = words(rng.randint(0, 3), rng.randrange(1 << 30), vocabulary=40)
            edited[position : position + rng.randint(0, 2)] = inserted
        texts.append(edited)
    return list(
        zip(rng.sample(range(100, 9000), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.95)])
def test_groups_and_edges_match_brute_force(
    spark, no_broadcast, monkeypatch, size, threshold
):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 7)
    monkeypatch.setattr(jaccard_join, "FIRST_PARTNERS", 1)
    monkeypatch.setattr("pagetide.operators.joins.SAMPLED_SHARE", 1.0)
    rows = [
        *make_edge_case_rows(),
        (50, EDGE_CASE_TEXTS[-1] + " and a new ending"),
        *make_near_duplicates(size),
    ]
    groups, edges = brute_force_jaccard_join(rows, size, threshold)
    join = JaccardJoin(documents(spark, rows), size, threshold)
    assert_rows_equal(join.groups(), groups)

    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    canonical_ids = set({text: doc_id for doc_id, text in rows_with_id}.values())
    expected = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if {*pair} <= canonical_ids
    ]
    assert_rows_equal(join.links(), expected)


def test_multi_stage_count_aggregation_produces_same_groups(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(shingle_sets, "FAN_OUT", 4)
    rows = make_near_duplicates(7)
    assert shingle_sets.estimate_block_count(documents(spark, rows)) > 4**2
    assert_rows_equal(
        JaccardJoin(documents(spark, rows)).groups(),
        brute_force_jaccard_join(rows, 5, 0.8)[0],
    )


def test_block_fan_out_is_bounded_regardless_of_bucket_count():
    counters = np.arange(1_000_000, dtype=np.uint64) << np.uint64(32)
    requests = [
        shingle_sets.build_count_requests(n, counters, counters.astype("u1"), 1000)
        for n in (0, 1, 1000)
    ]
    first_buckets, second_buckets, wrapped_buckets = (
        set(batch["bucket"].to_pylist()) for batch in requests
    )
    assert (
        len(requests[0]) == 1000
        and first_buckets.isdisjoint(second_buckets)
        and first_buckets == wrapped_buckets
    )


def test_threshold_is_inclusive_and_min_id_is_kept(spark):
    base = words(10, seed=0)
    rows = [(7, base), (3, base[:9]), (9, base[:7]), (None, base), (1, []), (2, [])]
    docs = documents(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows])
    deduplicated = JaccardJoin(docs, shingle_words=1, threshold=0.9).survivors()
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "row"),
        [(doc_id, "row") for doc_id in (3, 9, None, 1, 2)],
    )


def test_large_group_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    compared_pairs = []
    original_verify = JaccardJoin._verified

    def spy_verify(self, pairs):
        compared_pairs.extend(pairs.collect())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    base = " ".join(words(200, seed=0))
    groups = JaccardJoin(
        documents(spark, [(n, f"{base} own{n}") for n in range(1500)])
    ).groups()
    assert_rows_equal(groups.select("component_id").distinct(), [(0,)])
    assert (
        len(set(compared_pairs))
        == len(compared_pairs)
        <= 1500 * jaccard_join.FIRST_PARTNERS
    )


def test_candidate_generation_joins_materialized_postings_once(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 4)
    base = " ".join(words(100, seed=0))
    join = JaccardJoin(documents(spark, [(n, f"{base} own{n}") for n in range(30)]))
    known_components = spark.range(20).selectExpr("id AS node", "0L AS component")
    candidates = join._candidates(known_components)
    plan = get_physical_plan(candidates)
    assert [plan.count(operator) for operator in ("FileScan", "Join", "Exchange")] == [
        2,
        1,
        3,
    ]
    assert_rows_equal(
        candidates, [(a, b) for a, b in combinations(range(30), 2) if b >= 20]
    )


def test_texts_are_deduplicated_before_blocking_and_tasks_handle_multiple_blocks(
    spark, monkeypatch
):
    calls = []
    original_ordered_sets = jaccard_join.ordered_sets

    def spy_ordered_sets(docs, block_count, *args):
        calls.append((docs.count(), block_count))
        return original_ordered_sets(docs, block_count, *args)

    monkeypatch.setattr(jaccard_join, "ordered_sets", spy_ordered_sets)
    monkeypatch.setattr("pagetide.llm.shingle_sets.BLOCK_BYTES", 1000)
    rows = make_near_duplicates(seed=7)[:120]
    rows += [min(rows)] * 60
    assert_rows_equal(
        JaccardJoin(documents(spark, rows)).groups(),
        brute_force_jaccard_join(rows, 5, 0.8)[0],
    )
    [(num_texts, num_blocks)] = calls
    assert num_texts == len({text for _, text in rows}) and num_blocks > 16


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]], ids=["empty", "nulls"])
def test_handles_empty_input_and_null_texts(spark, rows):
    assert_rows_equal(
        JaccardJoin(documents(spark, rows)).groups(),
        [(doc_id, 0, doc_id) for doc_id, _ in rows],
    )


def test_sample_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.near_copy_groups(spark, sample_dir),
        brute_force_jaccard_join(rows, 3, 0.9)[0],
    )


def test_parity_filter_prunes_candidates_without_false_negatives(
    spark, large_dir, monkeypatch, record_property
):
    join = JaccardJoin(spark.read.parquet(f"{large_dir}/documents.parquet"))
    filtered_pairs = set(collect_rows(join._candidates(None)))
    original_may_link = join._may_link
    monkeypatch.setattr(join, "_may_link", lambda parity_words: original_may_link(0))
    unfiltered_pairs = set(collect_rows(join._candidates(None)))
    edges = {edge[:2] for edge in collect_rows(join.links())}
    record_property(
        "offered, passed, linked",
        [len(unfiltered_pairs), len(filtered_pairs), len(edges)],
    )
    assert edges and edges <= filtered_pairs < unfiltered_pairs
