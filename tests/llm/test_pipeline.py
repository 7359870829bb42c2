import zlib

import pytest

import corpus_pipeline
from pagetide.schemas import LONG, STRING, schema_of
from tests.helpers import get_file_mtimes, read_records, write_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, records

SCHEMA = schema_of(
    doc_id=LONG,
    text=STRING,
    lang=STRING,
    source=STRING,
    n_chars=LONG,
    **dict.fromkeys(CONFLICTING_COLUMN_NAMES, STRING),
)
# Synthetic test value; not a real credential.
FAKE_SECRET_TOKEN = "7c1e59b04ad3f8862e0b9d47a15c3f6e98d20b41"


def store(data_dir, rows) -> str:
    full_rows = [
        (doc_id, text, lang, None, None, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text, lang in rows
    ]
    write_table(data_dir / "documents.parquet", full_rows, SCHEMA)
    return str(data_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, sample_dir, tmp_path):
    lines = {
        line: row["lang"]
        for row in read_records(sample_dir, "documents")[:60]
        for line in row["text"].splitlines()
        if row["lang"] == "en"
        and len(set(line.split())) > 30
        and "token" not in line.lower()
    }
    lines_by_suffix = {line[-12:]: line for line in lines}
    distinct_lines = list(
        {line[:12]: line for line in lines_by_suffix.values()}.values()
    )
    clean_rows = [
        (n, line, "en" if n % 2 else None) for n, line in enumerate(distinct_lines[:20])
    ]
    long_text = "\n".join(distinct_lines[22:] * 10)
    rows = [
        *clean_rows,
        clean_rows[3],
        (None, distinct_lines[20], None),
        (100, None, "en"),
        (101, "1234 5678", "en"),
        (102, "совсем другой язык", None),
        (103, clean_rows[0][1], "en"),
        (104, long_text, "en"),
        (105, f"{long_text} the end", "en"),
        (106, f'{distinct_lines[21]} token = "{FAKE_SECRET_TOKEN}"', "en"),
    ]
    data_dir = store(tmp_path / "in", rows)
    output_dir = tmp_path / "out"
    sequences = records(corpus_pipeline.run(spark, data_dir, str(output_dir)))

    ids = {row[0] for row in rows}
    for stage, dropped_ids in [
        ("language_id", {100, 101, 102}),
        ("exact_dedup", {0}),
        ("near_dedup", {105}),
        ("secret_scan", set()),
    ]:
        stage_rows = records(spark.read.parquet(str(output_dir / stage)))
        ids -= dropped_ids
        assert {row["doc_id"] for row in stage_rows} == ids
        assert len(stage_rows) == len(ids) + (stage == "language_id")
        assert list(stage_rows[0]) == SCHEMA.names and all(
            stage_rows[0][column] == column for column in CONFLICTING_COLUMN_NAMES
        )
    expected_texts = {
        doc_id: text and text.replace(FAKE_SECRET_TOKEN, "[REDACTED]")
        for doc_id, text, _ in rows
    }
    assert all(row["text"] == expected_texts[row["doc_id"]] for row in stage_rows)
    lengths = {row["doc_id"]: row["n_chars"] for row in stage_rows if row["n_chars"]}
    assert lengths == {106: len(expected_texts[106])}
    assert {doc_id for sequence in sequences for doc_id in sequence["doc_ids"]} == ids
    for sequence in sequences:
        ids, ends = sequence["ids"], [*sequence["offsets"][1:], 4096]
        pieces = (
            ids[4 * start : 4 * end]
            for start, end in zip(sequence["offsets"], ends, strict=True)
        )
        assert [zlib.crc32(piece) for piece in pieces] == sequence["checksums"]

    mtimes_before = get_file_mtimes(output_dir)
    assert corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == len(
        sequences
    )
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "null"])
def test_empty_or_null_input_returns_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, store(tmp_path, rows)).collect() == []


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, tmp_path):
    data_dir = store(
        tmp_path, [(1, "plain words", None), (2, "12 34", None), (3, None, None)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_rows = records(corpus_pipeline.keep_known_languages(spark, docs, data_dir))
    assert [row["doc_id"] for row in filtered_rows] == [1] and list(
        filtered_rows[0]
    ) == SCHEMA.names


def test_language_filter_trains_on_all_labelled_rows(spark, tmp_path):
    rows = [
        (1, "plain words", "en"),
        (5, "совсем другой язык", "ru"),
        (6, "другой язык", None),
    ]
    docs = spark.read.parquet(f"{store(tmp_path, rows)}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 3
