"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import os
import pickle
import struct
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spyhop.llm import bpe
from spyhop.llm.pretokens import STANDARD_PATTERN, pretokenize
from spyhop.llm.queries import (
    RANK_FILE,
    bpe_round_trip,
    load_standard_vocabulary,
    compute_token_digests,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("'stmdrevlLé7٣ \n\t\xa0　\x1c\x85.!\U0001f600", max_size=25)
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=STANDARD_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return make_tiktoken_encoding(ranks).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_pretokenize_matches_standard_regex(texts):
    pretokens, bounds = pretokenize(make_text_block(texts), STANDARD_PATTERN)
    decoded = [pretoken.decode() for pretoken in pretokens.to_pylist()]
    actual = [decoded[start:stop] for start, stop in zip(bounds, bounds[1:])]
    assert actual == [regex.findall(STANDARD_PATTERN, text) for text in texts]


@settings(deadline=None, max_examples=200)
@given(
    EDGE_CASE_TEXTS_STRATEGY
    | st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])))
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(make_text_block(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken(vocabulary, expected_ids):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    text = "".join(f"{character}'s\n\n" for character in assigned)
    assert vocabulary.encode(make_text_block([text])).to_pylist() == [
        expected_ids(text)
    ]


def test_matches_whole_token_without_merge_path_and_breaks_ties_leftmost():
    ranks = {**SINGLE_BYTE_RANKS, b"aa": 300, b"xyz": 301}
    vocabulary = pickle.loads(pickle.dumps(bpe.Vocabulary(ranks, r"\S+|\s")))
    texts = ["xyz xyzz aaa", ""]
    assert vocabulary.encode(make_text_block(texts)).to_pylist() == [
        [301, 32, *b"xyzz ", 300, 97],
        [],
    ]
    assert make_tiktoken_encoding(ranks, r"\S+|\s").encode(texts[0]) == [
        301,
        32,
        *b"xyzz ",
        300,
        97,
    ]


def test_round_trips_edge_case_long_and_duplicate_texts(
    spark, vocabulary, expected_ids
):
    long_texts = [prose(1, 400_000), "ab" * 4000 + " " * 5000 + "=" * 5000]
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "<|endoftext|>", *long_texts]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids decoded")
    rows = collect_sorted_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert [row["token_ids"] for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    single_pass_df = bpe.round_trip(docs, vocabulary)
    assert collect_sorted_rows(
        single_pass_df
    ) == rows and "Exchange" not in get_physical_plan(single_pass_df)


def test_digesting_packed_ids_adds_no_python_udf(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, prose(1, 500)]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, packed=True)
    id_lists = [expected_ids(text or "") for text in texts]
    expected_packed = [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]
    assert [
        row["packed_ids"] for row in collect_sorted_rows(encoded_df)
    ] == expected_packed
    assert (
        get_physical_plan(
            compute_token_digests(bpe.decode(encoded_df, vocabulary))
        ).count(") ArrowEvalPython")
        == 2
    )


def test_round_trip_limits_batch_size_for_large_file(spark, tmp_path, monkeypatch):
    docs = spark.range(2_500, numPartitions=1).selectExpr(
        "id doc_id", "repeat('ab ', 1500) text"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with_computed_columns = bpe.with_computed_columns

    def with_batch_size_check(df, input_col, compute, schema):
        def check_and_compute(batch):
            if batch.nbytes > 2**22:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return compute(batch)

        return with_computed_columns(df, input_col, check_and_compute, schema)

    monkeypatch.setattr(bpe, "with_computed_columns", with_batch_size_check)
    assert bpe_round_trip(spark, str(tmp_path)).toArrow().num_rows == 2_500


def test_handles_invalid_utf8_null_lists_and_empty_input(spark, vocabulary):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.round_trip(invalid_df, vocabulary).select("decoded").first()[0]
        == "a�b".encode()
    )
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]
    assert bpe.round_trip(documents(spark, []), vocabulary).count() == 0


@pytest.mark.parametrize("unknown", [-1, 256, 10**6, None])
def test_decode_rejects_unknown_token_id(unknown):
    vocabulary = bpe.Vocabulary({**SINGLE_BYTE_RANKS, b"aa": 300})
    with pytest.raises(ValueError, match=f"has no id {unknown}"):
        vocabulary.decode(pa.array([[97, unknown]], pa.list_(pa.int32())))


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="all 256 single bytes"):
        bpe.Vocabulary({b"a": 0})
