from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dnsferry.llm.substrings import (
    strip_span_bytes,
    find_repeated_spans,
    remove_repeated_spans,
)
from dnsferry.llm.suffixes import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    replace_random_words,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


def brute_force(texts: dict[int, str | None], length: int) -> list[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    window_counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    rows = []
    for doc_id, data in encoded.items():
        repeated_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                repeated_mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeated_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeated_mask)
                    if not is_repeated
                ),
            )
        )
    return rows


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=90),
    st.integers(1, 9),
    st.binary(max_size=5),
)
def test_sorts_suffixes_with_long_common_prefixes(pattern, repeats, tail):
    data = bytes(pattern) * repeats + tail
    buckets = SuffixSorter(
        np.frombuffer(data, np.uint8), bucket_size=40
    ).sorted_buckets(np.arange(len(data)))
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(200, 1 << 22), (200, 4000), (7, 1 << 22)]
)
def test_repeated_spans_match_brute_force(spark, workspace, length, shard_bytes):
    rng = Random(length)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 6000)
    min_length_text, too_short_text = (
        "".join(rng.choices("bcfghjpq", k=size)) for size in (length, length - 1)
    )
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
                for _ in range(40)
            ),
            *(
                f"{delimiter}{substring}{delimiter}"
                for substring in (min_length_text, too_short_text)
                for delimiter in "12"
            ),
            *(
                f"{generate_text(rng, 40)}{(str(period) * length)[: length + period // 4]}."
                for period in range(4, 40)
            ),
            "y" * length,
            "z" * (length + 1),
            long_text[: length - 1],
            long_text,
            replace_random_words(rng, long_text, 100),
        ]
    )
    docs_df = create_corpus_df(spark, texts)
    assert collect_sorted_rows(
        strip_span_bytes(
            docs_df, find_repeated_spans(docs_df, workspace, length, shard_bytes)
        )
    ) == brute_force(texts, length)


def test_span_removal_keeps_valid_utf8_and_leaves_other_documents_unchanged(
    spark, workspace
):
    # In UTF-8, é and è share their first byte and é and ũ share their last, so the repeated span starts and ends mid-character.
    texts = {
        1: "aé-repeated-éb",
        2: "cũ-repeated-èd",
        3: "-repeated-",
        4: None,
        5: "",
        6: "on its own",
    }
    docs_df = create_corpus_df(spark, texts)
    deduplicated_df = remove_repeated_spans(
        docs_df, find_repeated_spans(docs_df, workspace, length=10)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "ab"),
        (2, "cd"),
        (4, None),
        (5, ""),
        (6, "on its own"),
    ]
