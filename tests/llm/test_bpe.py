import itertools
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_other_columns_unchanged,
    row_multiset,
    documents,
    edge_case_rows,
    get_physical_plan,
    read_rows,
    sha256,
)
from viewtally.llm.bpe import Vocabulary, decode_ids, encode_texts
from viewtally.llm.perfect_hash import PerfectHash
from viewtally.llm.queries import token_digests

TEXTS = st.text() | st.text(" \n\t\x1c\x85\xa0'stdlaé1٣.😀")


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, library_encoder, texts):
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == [library_encoder.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_assigned_unicode_characters_match_tiktoken(vocabulary, library_encoder):
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    text = "".join(f"{c}'s  {c}" for c in assigned[:14_000] + assigned[14_000::20])
    assert vocabulary.encode([text]).to_pylist() == [
        library_encoder.encode_ordinary(text)
    ]


def test_short_whitespace_sequences_match_tiktoken(vocabulary, library_encoder):
    runs = (
        itertools.product(" \n\xa0\u3000's.я", repeat=length) for length in range(6)
    )
    texts = [text for run in itertools.chain(*runs) for text in ("".join(run), "next")]
    assert vocabulary.encode(texts).to_pylist() == list(
        map(library_encoder.encode_ordinary, texts)
    )


def test_custom_split_pattern_can_span_words():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a b": 256}
    assert Vocabulary(ranks, r"[^,]+|,").encode(["a b,a"]).to_pylist() == [
        [256, 44, 97]
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 17, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = [str(n).encode() for n in range(count)]
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(count))


def test_whole_tokens_skip_merging_and_ties_merge_leftmost():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 300}
    ids = Vocabulary(ranks).encode(["aaa", "xyz", "xyzz"])
    assert ids.to_pylist() == [[256, 97], [300], [120, 121, 122, 122]]
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_sample_digests_match_tiktoken(spark, sample_dir, library_encoder):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library_encoder.encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    digests_df = token_digests(spark, sample_dir)
    plan = get_physical_plan(digests_df)
    assert plan.count("ArrowEvalPython") == plan.count("encode_and_decode(") == 1
    assert row_multiset(digests_df.collect()) == row_multiset(expected)


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*edge_case_rows(), (1, " " * 300_000 + "end"), (2, "<|endoftext|>")]
    docs = documents(spark, rows, clashing=True)
    decoded_df = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    actual = decoded_df.select("doc_id", "decoded").collect()
    assert row_multiset(actual) == row_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert_other_columns_unchanged(decoded_df, "decoded")
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    # Synthetic input containing invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "decoded"
    ).first() == ("a�".encode(),)


def test_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array(
        [[0], [64], None, [], [64, -1], [10**6], [None]], pa.list_(pa.int64())
    )
    assert vocabulary.decode(ids[1:]).to_pylist() == [b"a", None, b"", None, None, None]
