"""Tests for corpus reading and the helpers shared by the operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dnsferry.llm import corpus as corpus_module
from dnsferry.llm.blocks import to_text_block, iter_text_blocks
from dnsferry.llm.corpus import documents, filter_by_doc_ids, select_texts
from dnsferry.llm.exchange import make_records, find_shared_key_entries
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, assign_doc_ids
from tests.support import collect_sorted_rows


def test_deduplicates_by_doc_id_keeping_max_text(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
        "doc_id int, text string",
    )
    assert collect_sorted_rows(documents(df)) == [(1, "b"), (2, None)]
    assert collect_sorted_rows(select_texts(df)) == [(1, "b"), (2, "")]


@pytest.mark.parametrize(
    "limit", [0, corpus_module.BROADCAST_WORDS], ids=["shuffled", "broadcast"]
)
def test_filter_by_doc_ids_preserves_all_columns(spark, workspace, monkeypatch, limit):
    monkeypatch.setattr(corpus_module, "BROADCAST_WORDS", limit)
    docs = documents(create_corpus_df(spark, assign_doc_ids(EDGE_CASE_TEXTS * 20)))
    expected = docs.filter("doc_id % 7 = 0 OR doc_id = -1")
    assert collect_sorted_rows(
        filter_by_doc_ids(docs, expected, workspace)
    ) == collect_sorted_rows(expected)


@given(st.lists(st.text("ab\0é \n", max_size=40), max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [word for text in texts for word in text.encode().split()]
    words = to_text_block(pa.array(texts, pa.string())).words()
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_blocks_contain_each_text_exactly_once():
    texts = [text or "" for text in EDGE_CASE_TEXTS * 3]
    blocks = list(
        iter_text_blocks([pa.record_batch({"text": texts}).slice(1)], size=50)
    )
    assert [text for rows, _ in blocks for text in rows["text"].to_pylist()] == texts[
        1:
    ]
    assert (
        b"".join(block.data.tobytes() for _, block in blocks)
        == "".join(texts[1:]).encode()
    )


def test_exchange_finds_shared_keys_without_hot_key_skew(spark, workspace):
    entry_dtype = np.dtype([("key", "<i8"), ("id", "<i4")])

    def compute_keys(ids):
        return np.where(ids % 3 == 0, -1, ids % 25_000)

    def generate_entries(batches):
        return (
            make_records(
                entry_dtype,
                compute_keys(batch["id"].to_numpy()),
                batch["id"].to_numpy(),
            )
            for batch in batches
        )

    shared_entries = find_shared_key_entries(
        spark.range(30_000), generate_entries, entry_dtype, 30_000, workspace
    )
    keys = compute_keys(np.arange(30_000)).tolist()
    counts = Counter(keys)
    assert collect_sorted_rows(shared_entries) == sorted(
        (key, row_id) for row_id, key in enumerate(keys) if counts[key] > 1
    )

    packets = spark.read.parquet(workspace.path("packets-0")).filter("owner >= 0")
    partition_bytes = [
        size
        for _, size in collect_sorted_rows(
            packets.selectExpr("owner", "length(entries) AS n")
            .groupBy("owner")
            .sum("n")
        )
    ]
    assert max(partition_bytes) < 1.3 * min(partition_bytes)
