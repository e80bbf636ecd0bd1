from __future__ import annotations

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from dnsferry.llm import linking
from dnsferry.llm.components import merge_components
from dnsferry.llm.jaccard import find_similar_components, find_similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    create_corpus_df,
    replace_random_words,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


def build_shingle_sets(texts: dict[int, str | None], size: int) -> dict[int, set]:
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, 1))
            if words
        }
    return shingle_sets


def brute_force(
    texts: dict[int, str | None], size: int, threshold: float
) -> list[tuple]:
    sets = build_shingle_sets(texts, size)
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b]) > 0
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in components(sets, edges).items()
    )


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (1, 0.6)])
def test_components_match_brute_force(spark, workspace, monkeypatch, size, threshold):
    monkeypatch.setattr(linking, "_GROUPS_PER_TILE", 4)
    rng = Random(size)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 3000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    numbered_words = [f"w{i}" for i in range(23)]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *edit_chain,
            *(
                replace_random_words(rng, base_text, rng.randint(1, 3))
                for _ in range(80)
            ),
            *(f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)),
            *(
                " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9)))
                for _ in range(120)
            ),
            *(" ".join(numbered_words[:length]) for length in (23, 20, 16)),
            long_text,
            replace_random_words(rng, long_text, 20),
        ]
    )
    actual_df = find_similar_components(
        create_corpus_df(spark, texts), workspace, size, threshold
    )
    assert collect_sorted_rows(actual_df) == brute_force(texts, size, threshold)


def test_similarity_join_returns_all_similar_pairs_of_distinct_sets(spark, workspace):
    rng = Random(12)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(rng.choices("abcdefghijkl", k=9)) for _ in range(300)),
        ]
    )
    sets = build_shingle_sets(texts, 1)
    canonical_ids = {
        doc_id: min(other_id for other_id in sets if sets[other_id] == shingles)
        for doc_id, shingles in sets.items()
        if shingles
    }
    pairs_df, members_df = find_similar_pairs(
        create_corpus_df(spark, texts), workspace, words=1, threshold=0.75
    )

    assert collect_sorted_rows(members_df) == [
        (doc_id, canonical_ids.get(doc_id, doc_id)) for doc_id in sets
    ]
    all_pairs = combinations(sorted(set(canonical_ids.values())), 2)
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in all_pairs
    ]
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in similarities if pair[2] >= 0.75
    ]


def test_large_bucket_of_matches_needs_one_comparison_per_member(spark, workspace):
    items_df = spark.range(5000).select(
        "id", F.array(F.lit(1), F.lit(2)).alias("keys"), F.struct("id").alias("traits")
    )
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df

    similarity = linking.Similarity(
        lambda posting: posting["position"],
        lambda left, right: F.lit(True),
        verify_pairs,
    )
    labels_df = linking.find_linked_components(items_df, similarity, workspace)
    assert collect_sorted_rows(labels_df.groupBy("component").count(), "count") == [
        (5000,)
    ]
    assert comparison_counts == [4999]


def test_merges_components_across_tasks(spark, workspace, monkeypatch):
    monkeypatch.setattr("dnsferry.llm.components._LINKS_PER_TASK", 300)
    rng = Random(2)
    edges = [*pairwise(range(500)), *((999, leaf) for leaf in range(600, 900)), (1, 1)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(250)
    ]
    labels_df = spark.range(1500).selectExpr("id", "id AS component")
    actual = collect_sorted_rows(
        merge_components(
            labels_df, spark.createDataFrame(edges, "a long, b long"), workspace
        )
    )
    assert components(range(1500), actual) == components(range(1500), edges)
    assert all(
        actual[component_id] == (component_id, component_id)
        for _, component_id in actual
    )


def test_rejects_invalid_threshold(spark, workspace):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_components(create_corpus_df(spark, {}), workspace, threshold=0)
