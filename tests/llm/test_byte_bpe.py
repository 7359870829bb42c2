from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import batches, byte_bpe, queries
from pagetide.llm.tables import get_tokenizer_path
from tests.helpers import assert_rows_equal, get_physical_plan, read_records
from tests.llm.corpus import documents, make_edge_case_rows

SHORT_WORDS = [
    bytes(word) for size in range(2, 6) for word in product(b"ab", repeat=size)
]


def build_tiktoken_encoder(vocabulary: byte_bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(texts: list[str], vocabulary: byte_bpe.Vocabulary) -> list[list[int]]:
    input_batches = (pa.record_batch({"doc_id": [0], "text": [text]}) for text in texts)
    encoded = batches.encode_by_word(
        input_batches, lambda w: byte_bpe.encode_words(w, vocabulary)
    )
    return [
        ids for _, batch_token_ids in encoded for ids in batch_token_ids.to_pylist()
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(SHORT_WORDS), unique=True),
    st.lists(st.text("ab", max_size=40)),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    ranked_tokens = [bytes([byte]) for byte in range(256)] + tokens
    vocabulary = byte_bpe.Vocabulary(
        {token: rank for rank, token in enumerate(ranked_tokens)}
    )
    assert encode_texts(texts, vocabulary) == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


@settings(deadline=None)
@given(st.lists(st.text(" \n\t\r\x1c\x85\xa0   　'stlZé文р1²,.!", max_size=30)))
def test_splitting_on_word_boundaries_preserves_token_ids(vocabulary, library, texts):
    assert encode_texts(texts, vocabulary) == list(map(library, texts))


def test_encoding_is_independent_of_block_sizes(vocabulary, library, monkeypatch):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 150)
    monkeypatch.setattr(batches, "GATHERED_WORDS", 3)
    monkeypatch.setattr(byte_bpe, "STEP", 50)
    texts = [text or "" for _, text in make_edge_case_rows()]
    assert encode_texts(texts, vocabulary) == list(map(library, texts))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_encode_decode_round_trip(spark, vocabulary, library, rows):
    encoded_df = byte_bpe.encode(documents(spark, rows), vocabulary)
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows_equal(byte_bpe.decode(encoded_df, vocabulary), expected)


def test_null_ids_decode_to_empty_bytes(spark, vocabulary):
    df = spark.createDataFrame(
        [(None, 1), ([None, 0], 2)], "ids array<int>, decoded int"
    )
    assert_rows_equal(byte_bpe.decode(df, vocabulary), [(None, b""), ([None, 0], b"!")])


def test_encodes_sample_data_without_shuffle(spark, sample_dir, vocabulary, library):
    def build_expected_row(doc_id, text, **_):
        ids = library(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = [
        build_expected_row(**row) for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(queries.token_round_trips(spark, sample_dir), expected)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(byte_bpe.encode(docs, vocabulary))


def test_splitting_matches_tiktoken_for_all_code_points():
    vocabulary = byte_bpe.Vocabulary.read(
        get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE)
    )
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f"a{char}'s " for char in chars[n::256]) for n in range(256)]
    assert encode_texts(texts, vocabulary) == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )
