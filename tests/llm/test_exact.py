from __future__ import annotations

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dnsferry.llm.blocks import WHITESPACE
from dnsferry.llm.exact import (
    find_exact_duplicates,
    golomb_decode,
    golomb_encode,
    find_duplicate_candidates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


@given(st.sets(st.integers(0, 2**61), min_size=1))
def test_golomb_round_trip(values):
    assert golomb_decode(golomb_encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb_encode(values)) / len(values) < 10 + 1.7


@pytest.mark.parametrize(
    "spare_bits", [0, 10], ids=["most fingerprints collide", "few collide"]
)
def test_duplicate_groups_match_grouping_by_normalised_bytes(
    spark, workspace, spare_bits
):
    rng = Random(1)
    whitespace_variants = ["a b", "ab", "a \x0b b", " a b ", "a b", "éé x", "ééx  "]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *whitespace_variants,
            *["hot copy"] * 150,
            *(generate_text(rng, 3) for _ in range(300)),
        ]
    )
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )

    assert collect_sorted_rows(
        find_exact_duplicates(
            create_corpus_df(spark, texts), workspace, WHITESPACE, spare_bits
        )
    ) == sorted(
        (doc_id, min(group)[1], len(group), hashlib.sha256(normalised).digest())
        for normalised, group in groups.items()
        for _, doc_id in group
    )


def test_candidates_include_all_duplicates_with_few_false_positives(spark, workspace):
    digest = F.unhex(F.sha2((F.col("id") % 19_900).cast("string"), 256))
    digests = spark.range(20_000).select(
        F.col("id").alias("doc_id"), digest.alias("digest")
    )
    candidate_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            find_duplicate_candidates(digests, 20_000, 10, workspace)
        )
    }
    assert {*range(100), *range(19_900, 20_000)} <= candidate_ids
    assert len(candidate_ids) < 200 + 60
