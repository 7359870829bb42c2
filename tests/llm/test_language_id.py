import math
from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pagetide.llm import language_id, queries
from pagetide.llm.batches import to_byte_buffer
from pagetide.llm.language_id import STRETCH_BYTES, LanguageModel, count_phrases
from pagetide.llm.suffix_automaton import PhraseTable
from tests.helpers import assert_rows_equal, read_records, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    records,
    add_conflicting_columns,
)

# Synthetic test data.
ENGLISH_TEXT = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN_TEXT = "das wetter ist schön und die kinder spielen mit ihren freunden im garten"
LABELLED_ROWS = [
    (1, ENGLISH_TEXT, "en"),
    (2, GERMAN_TEXT, "de"),
    (3, "123", "x"),
    (4, None, "y"),
    (5, "z", None),
]


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def count_greedy_phrases(text: str | bytes, reference: str | bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_labelled_df(spark, LABELLED_ROWS))


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=60)),
    st.integers(1, 70),
)
@example("abcabcab", ["abc" * STRETCH_BYTES, "", "ab"], STRETCH_BYTES)
@example("aaa", ["a" * 100], 7)
def test_automaton_finds_longest_matches_across_chunk_boundaries(
    reference, texts, chunk_bytes
):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    with patch.object(language_id, "STRETCH_BYTES", chunk_bytes):
        [phrase_counts] = count_phrases(
            [PhraseTable.of(reference.encode())], data, offsets
        )
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text, reference) for text in texts
    ]


def normalize_text(text: str | None) -> str:
    has_letter = regex.search(r"\p{L}", text or "")
    return regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ") if has_letter else ""


def brute_force_detect_language(
    text: str | None, references: dict[str, str]
) -> tuple[str, float]:
    if not (text_bytes := normalize_text(text).encode()):
        return "und", 0.0
    phrase_counts = {
        lang: count_greedy_phrases(text_bytes, references[lang].encode())
        for lang in sorted(references)
    }
    bit_costs = {
        lang: phrase_counts[lang] * math.log2(len(references[lang].encode()) + 2)
        for lang in phrase_counts
    }
    best_lang = min(bit_costs, key=bit_costs.get)
    return best_lang, (1 - phrase_counts[best_lang] / len(text_bytes)) / sum(
        2 ** (bit_costs[best_lang] - cost) for cost in bit_costs.values()
    )


def test_fit_uses_only_labelled_rows_with_letters(model):
    assert_rows_equal(
        model.known.rows,
        [("de", normalize_text(GERMAN_TEXT)), ("en", normalize_text(ENGLISH_TEXT))],
    )


def test_training_sample_is_capped_at_row_boundaries(spark):
    rows = [(n, f"{ENGLISH_TEXT} {'x' * n}", "en") for n in range(1, 30)] * 2 + [
        (0, GERMAN_TEXT * 9, "de")
    ]
    references = dict(
        collect_rows(
            LanguageModel.fit(
                make_labelled_df(spark, rows), sample_bytes=300
            ).known.rows
        )
    )
    assert references["de"] == normalize_text(GERMAN_TEXT * 9)
    small_sample = LanguageModel.fit(
        make_labelled_df(spark, rows), sample_docs=3, sample_bytes=251
    ).known.rows
    assert dict(collect_rows(small_sample))["en"] == "".join(
        normalize_text(text) for _, text, _ in rows[:2]
    )
    assert references["en"] == "".join(normalize_text(text) for _, text, _ in rows[:3])


@pytest.mark.parametrize("pass_bytes", [1, 1 << 20])
def test_predictions_and_scores_match_brute_force_for_any_pass_count(
    spark, model, pass_bytes
):
    rows = [
        *make_edge_case_rows(),
        (50, "the garten"),
        (51, "mit friends"),
        (52, f"{GERMAN_TEXT} and " * 99),
    ]
    references = dict(collect_rows(model.known.rows))
    predictions = LanguageModel(model.known.rows, pass_bytes).identify(
        documents(spark, rows)
    )
    assert_rows_equal(
        predictions,
        [
            (doc_id, *brute_force_detect_language(text, references))
            for doc_id, text in rows
        ],
    )


def test_many_languages_are_broadcast_in_bounded_batches(spark):
    texts = ("".join(chr(0x4E00 + 5 * n + k) for k in range(5)) * 3 for n in range(300))
    rows = [(n, text, f"made-up-{n}") for n, text in enumerate(texts)]
    model = LanguageModel.fit(make_labelled_df(spark, rows), pass_bytes=200_000)
    batch_bytes = [
        sum(entry[-1].nbytes for entry in batch) for batch in model.portions()
    ]
    assert len(batch_bytes) > 2 and max(batch_bytes) <= 200_000
    predictions = model.identify(make_labelled_df(spark, rows)).drop("score")
    assert_rows_equal(predictions, [(doc_id, lang) for doc_id, _, lang in rows])


def test_prediction_uses_full_text(spark, model):
    rows = [
        (1, f"{ENGLISH_TEXT} " * 300 + f"{GERMAN_TEXT} " * 900),
        (2, "THE CHILDREN, THE GARDEN!"),
    ]
    assert_rows_equal(
        model.identify(documents(spark, rows)).drop("score"), [(1, "de"), (2, "en")]
    )


def test_every_edge_case_row_gets_prediction(spark, model):
    predictions = records(
        model.identify(documents(spark, [*make_edge_case_rows(), (50, "12 + 3 ́")]))
    )
    assert len(predictions) == len(make_edge_case_rows()) + 1
    assert {row["doc_id"] for row in predictions if row["lang_pred"] == "und"} == {
        0,
        1,
        2,
        50,
    }
    assert all(0 <= row["score"] <= (row["lang_pred"] != "und") for row in predictions)
    assert model.identify(documents(spark, [])).collect() == []


def test_tie_is_broken_alphabetically_with_low_score(spark):
    model = LanguageModel.fit(
        make_labelled_df(spark, [(1, ENGLISH_TEXT, "b"), (2, ENGLISH_TEXT, "a")])
    )
    [prediction] = records(model.identify(documents(spark, [(1, ENGLISH_TEXT)])))
    assert prediction["lang_pred"] == "a" and prediction["score"] <= 0.5


def test_model_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(make_labelled_df(spark, []))
    assert_rows_equal(
        model.identify(documents(spark, [(1, ENGLISH_TEXT)])), [(1, "und", 0.0)]
    )


def test_filters_out_unknown_and_unselected_languages(spark, model):
    docs = documents(
        spark, [(1, ENGLISH_TEXT), (2, GERMAN_TEXT), (3, "погода хорошая"), (4, None)]
    )
    assert model.keep(docs, 0.3).columns == docs.columns
    assert_rows_equal(
        model.keep(docs, 0.3).select("doc_id", "guess"), [(1, "guess"), (2, "guess")]
    )
    assert_rows_equal(model.keep(docs, 0.3, ["de"]).select("doc_id"), [(2,)])


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    predictions = records(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels) and 200 < len(is_correct) < 300
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_are_excluded_from_training(spark):
    # CRC-32 modulo 4 is 2 for doc_id '5' (held out) and 3 for doc_id '1' (training).
    model = queries.train_language_model(
        make_labelled_df(spark, [(1, ENGLISH_TEXT, "en"), (5, GERMAN_TEXT, "de")])
    )
    assert_rows_equal(model.known.rows.select("lang"), [("en",)])
