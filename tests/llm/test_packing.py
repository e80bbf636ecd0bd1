from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from dnsferry.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_once_without_gaps(spark, workspace, codec, tokenizer):
    rng = Random(5)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *["hot copy"] * 40,
            *(generate_text(rng, rng.randint(1, 200)) for _ in range(60)),
        ]
    )
    packed_df = pack_documents(
        create_corpus_df(spark, texts), workspace, codec, length=64, end_id=70_000
    )
    segments = collect_sorted_rows(
        packed_df,
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )

    expected = {
        doc_id: [*tokenizer.encode(text or "").ids, 70_000]
        for doc_id, text in texts.items()
    }
    unpacked, stream = {doc_id: [] for doc_id in texts}, b""
    for sequence_id, offset, doc_id, start, length, doc_tokens, ids in segments:
        assert (sequence_id, offset) == divmod(len(stream) // 4, 64)
        assert (start, 4 * length, doc_tokens) == (
            len(unpacked[doc_id]),
            len(ids),
            len(expected[doc_id]),
        )
        assert offset < offset + length <= 64
        unpacked[doc_id] += np.frombuffer(ids, "<u4").tolist()
        stream += ids
    assert unpacked == expected
    expected_sequences = [
        (i, stream[byte_offset : byte_offset + 256])
        for i, byte_offset in enumerate(range(0, len(stream), 256))
    ]
    assert (
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
        == expected_sequences
    )

    repacked_df = pack_documents(
        create_corpus_df(spark, texts).repartition(3),
        workspace,
        codec,
        length=64,
        end_id=70_000,
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_same_topic_documents_are_packed_together(spark, workspace, codec):
    rng = Random(6)
    topics = [
        "sun moon star sky",
        "bread milk salt egg",
        "law court judge trial",
        "ship sail harbour wave",
    ]
    texts = {
        doc_id: " ".join(rng.choices(topics[doc_id % 4].split(), k=80))
        for doc_id in range(200)
    }
    packed_df = pack_documents(
        create_corpus_df(spark, texts), workspace, codec, length=1024, end_id=0
    ).filter("start = 0")
    ordered_doc_ids = [
        doc_id
        for *_, doc_id in collect_sorted_rows(
            packed_df, "sequence_id", "offset", "doc_id"
        )
    ]
    assert (
        np.mean([left % 4 == right % 4 for left, right in pairwise(ordered_doc_ids)])
        > 0.8
    )
