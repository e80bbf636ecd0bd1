from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dnsferry.llm.search import (
    BallTreeIndex,
    TreeSearch,
    build_tree,
    quantise_embedding,
)
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 50 == 0):
        candidates = (item for item in vectors.items() if item[0] != query_id)
        scores = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("count", [3, 4000])
def test_search_matches_brute_force(spark, workspace, count):
    rng = Random(7)
    vectors = {
        n: [rng.randint(-9, 9) for _ in range(4)] if n % 3 else [9, 9, 0, 1]
        for n in range(count)
    }
    if count > 3:
        vectors |= {
            50: [],
            100: [0, 0],
            150: [1, 2, 3, 4, 5],
            200: [2**30 + 1],
            -50: [2**30 + 3, 0, 0, 0, 7],
        }
    invalid_rows = [
        (None, [1]),
        (-100, None),
        (-150, [1, None]),
        (-200, [2**40]),
        (1, vectors[1]),
    ]
    vectors_df = spark.createDataFrame(
        [*vectors.items(), *invalid_rows], SCHEMA
    ).withColumn("shard", F.lit("clashes"))

    index = BallTreeIndex(vectors_df, workspace, shard_vectors=400)
    actual_df = index.search(
        vectors_df.filter("vec_id % 50 = 0"), k=5, skip_own_id=True, block_queries=30
    )
    assert collect_sorted_rows(actual_df) == brute_force(vectors, 5)


def test_bounds_and_shared_score_thresholds_prune_most_vectors():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    tree = build_tree(
        pa.table(
            {
                "shard": [0] * len(points),
                "vec_id": range(len(points)),
                "vector": points.tolist(),
            }
        )
    )

    def count_scored_pairs(min_scores: list[int | None]) -> int:
        queries = {
            "query_id": range(50),
            "vector": points[:50].tolist(),
            "floor": pa.array(min_scores, pa.int64()),
        }
        search = TreeSearch(tree, pa.table(queries), k=5, skip_own_id=False)
        assert search.hits()["score"].to_pylist() == top_scores.ravel().tolist()
        return search.scored_pairs

    top_scores = -np.sort(-points[:50] @ points.T)[:, :5]
    assert (
        count_scored_pairs(top_scores[:, -1].tolist())
        < count_scored_pairs([None] * 50)
        < 50 * len(points) / 4
    )


def test_quantisation_rounds_down_and_maps_unrepresentable_values_to_null(spark):
    embeddings_df = spark.createDataFrame(
        [([0.5, -0.001, None, float("nan"), float("inf"), 1e30],)],
        "embedding array<float>",
    )
    assert collect_sorted_rows(
        embeddings_df.select(quantise_embedding(F.col("embedding"), 256))
    ) == [([128, -1, None, None, None, None],)]
