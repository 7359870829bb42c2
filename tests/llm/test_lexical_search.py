import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import lexical_search, queries
from pagetide.llm.lexical_search import (
    TERM,
    ScoredPostingList,
    SearchIndex,
    find_top_k_documents,
)
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows


def extract_terms(text: str | None) -> list[str]:
    return re.findall(TERM, (text or "").encode().lower().decode())


def brute_force_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    num_docs = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def compute_bm25(tf: Counter, terms: set[str]) -> int:
        length_norm = 50 + 50 * tf.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))
            for term in terms & tf.keys()
        )

    rows = []
    for item_id, terms in query_terms.items():
        hits = [
            (doc_id, score)
            for doc_id, tf in doc_term_freqs
            if (score := compute_bm25(tf, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0]))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)]
    return rows


def make_items_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def to_scored_list(scores_by_doc: dict[int, int]) -> ScoredPostingList:
    doc_indices, scores = np.array(sorted(scores_by_doc.items())).T
    return ScoredPostingList(doc_indices, scores, int(scores.max()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 11), st.sampled_from([0, 1, 2, 9, 10]), min_size=1
        )
    ),
    st.integers(1, 5),
)
def test_accumulator_pruning_preserves_top_k_and_tie_order(posting_lists, k):
    totals = sum(map(Counter, posting_lists), Counter())
    expected = sorted(totals.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    doc_indices, scores, _ = find_top_k_documents(
        [to_scored_list(postings) for postings in posting_lists], 12, k
    )
    assert list(zip(doc_indices.tolist(), scores.tolist(), strict=True)) == expected


def test_common_terms_add_to_scores_without_creating_accumulators():
    rare = dict.fromkeys(range(0, 1000, 100), 50)
    common = {n: n % 7 for n in range(1000)}
    doc_indices, scores, num_accumulators = find_top_k_documents(
        [to_scored_list(rare), to_scored_list(common)], 1000, k=2
    )
    assert (doc_indices.tolist(), scores.tolist(), num_accumulators) == (
        [300, 600],
        [56, 55],
        10,
    )


def test_ranking_matches_brute_force_on_edge_cases_and_ties(spark):
    docs = [
        *make_edge_case_rows(),
        *((doc_id, "two one") for doc_id in (90, None, 70, 80, -5)),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "words"),
        (4, "two"),
        (None, "ID one"),
        (50, "unheard"),
    ]
    index = SearchIndex(documents(spark, docs))
    assert_rows_equal(
        index.search(make_items_df(spark, items), k=6),
        brute_force_search(docs, items, 6),
    )
    assert index.search(make_items_df(spark, [])).collect() == []


def test_ranking_matches_brute_force_across_segments_and_batches(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BATCH_QUERIES", 7)
    rng = random.Random(0)

    def make_random_text(term_limit: int) -> str:
        return " ".join(
            f"t{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(term_limit))
        )

    docs = [
        (doc_id, "t1 t2 t3" if doc_id % 3 else make_random_text(60))
        for doc_id in range(900)
    ]
    items = [(item_id, make_random_text(12)) for item_id in range(30)]
    actual = SearchIndex(documents(spark, docs, partitions=7)).search(
        make_items_df(spark, items), 10
    )
    assert_rows_equal(actual, brute_force_search(docs, items, 10))


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "...")]], ids=["no rows", "no terms"]
)
def test_empty_index_returns_no_results(spark, docs):
    index = SearchIndex(documents(spark, docs))
    assert index.search(make_items_df(spark, [(1, "word")])).collect() == []


def test_sample_query_matches_sql(spark, sample_dir):
    result = queries.benchmark_matches(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries.BENCHMARK_MATCHES_SQL)
