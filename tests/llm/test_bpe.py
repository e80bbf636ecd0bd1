from __future__ import annotations

import sys
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dnsferry.llm.arrays import to_list_column
from dnsferry.llm.blocks import to_text_block
from dnsferry.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"'stdm \n\t\x1c\x85 　a1²!é中😀\0",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "<|",
    "<|endoftext|>",
]


def assert_same_as_library(texts, codec, tokenizer):
    ids = to_list_column(*codec.encode(to_text_block(pa.array(texts, pa.string()))))
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.decode(ids) == texts


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_token_ids_match_reference_tokenizer(codec, tokenizer, texts):
    assert_same_as_library(texts, codec, tokenizer)


def test_encodes_long_words_and_all_unicode_planes(codec, tokenizer):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    long_words = [
        "a" * 128,
        "a" * 129,
        " " * 999,
        "=" * 5000,
        "中文" * 400,
        generate_text(Random(0), 3000).replace(" ", ""),
    ]
    assert_same_as_library(
        [*long_words, *(f"a{chr(code_point)}'s" for code_point in code_points)],
        codec,
        tokenizer,
    )


@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, tokenizer, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_document_encode_decode_round_trip(spark, codec, tokenizer):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, generate_text(Random(1), 50_000)])
    assert collect_sorted_rows(
        decode_documents(encode_documents(create_corpus_df(spark, texts), codec), codec)
    ) == sorted(
        (doc_id, tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in texts.items()
    )


def test_handles_invalid_utf8_and_token_ids(spark, codec):
    # Synthetic bytes that aren't valid UTF-8.
    invalid_docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    assert collect_sorted_rows(
        decode_documents(encode_documents(invalid_docs, codec), codec), "text"
    ) == [("a�",)]
    invalid_tokens = spark.createDataFrame(
        [(1, None), (2, [64, None, -1])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(
        decode_documents(invalid_tokens, codec), "doc_id", "text"
    ) == [(1, ""), (2, "a")]


def test_rejects_non_byte_level_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_path.with_name("word_bpe_49k.json"))
