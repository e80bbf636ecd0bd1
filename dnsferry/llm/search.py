"""Exact maximum inner product search, using branch and bound over one ball tree per shard.

Based on Ram and Gray, "Maximum inner-product search using cone trees" (2012). Scores within a ball are bounded by
dot(q, centre) + |q| * radius, so a ball whose bound is below a query's current kth best score is pruned. Shards are
searched in waves of increasing size, and each wave uses the kth best scores from earlier waves as its thresholds.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.llm.arrays import (
    mark_run_starts,
    flatten_list_column,
    to_list_column,
    lengths_to_offsets,
    ragged_indices,
)
from dnsferry.llm.corpus import get_num_partitions, hash_partition_id
from dnsferry.session import create_empty_dataframe
from dnsferry.storage.workspace import Workspace

_LEAF_SIZE = 128
_WAVE_GROWTH = 8
_NO_SCORE = np.iinfo(np.int64).min
# Inner products cannot overflow 64 bits as long as squared norms stay below this limit.
_MAX_SQUARED_LENGTH = 9e18
_NODE_SCHEMA = "shard long, node long, centre array<double>, radius double, ids array<long>, points array<long>"
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Quantise each component x to floor(`scale` * x). Values that are null, non-finite or over 64 bits become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantise_component)


class BallTreeIndex:
    """Sharded ball tree index over a DataFrame of integer vectors (vec_id, vector), stored as one row per node.

    For both indexed vectors and queries, a row is dropped if its id, its vector or any component is null, or if its
    norm is so large that a score could overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Vectors with fewer dimensions than others are zero-padded.
    """

    def __init__(
        self, vectors: DataFrame, workspace: Workspace, shard_vectors: int = 1 << 15
    ):
        vectors, num_vectors = workspace.save_counted(
            _filter_valid_vectors(vectors), "vectors"
        )
        self._workspace = workspace
        self._shards = get_num_partitions(
            vectors.sparkSession, num_vectors, shard_vectors
        )
        shards = vectors.withColumn(
            "shard", hash_partition_id("vec_id", self._shards)
        ).groupBy("shard")
        self._nodes = workspace.save(
            shards.applyInArrow(build_tree, _NODE_SCHEMA), "ball_trees"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_queries: int = 1 << 13,
    ) -> DataFrame:
        """Return up to `k` top-scoring vectors for each query (vec_id, vector), as (query_id, rank, vec_id, score).

        Ties are broken by ascending vec_id. Each task loads one shard and one block of about `block_queries` queries.
        """
        if k < 1:
            raise ValueError("k must be positive")

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            return TreeSearch(nodes, query_block, k, skip_own_id).hits()

        queries, num_queries = self._workspace.save_counted(
            _filter_valid_vectors(queries).toDF("query_id", "vector"), "queries"
        )
        num_blocks = max(-(-num_queries // block_queries), 1)
        queries = queries.withColumn("block", hash_partition_id("query_id", num_blocks))
        top_k = _select_top_k(
            create_empty_dataframe(queries.sparkSession, _HIT_SCHEMA), k
        )
        first_shard = 0
        while first_shard < self._shards:
            last_shard = min(max(first_shard * _WAVE_GROWTH, 1), self._shards) - 1
            thresholds = top_k.filter(F.col("rank") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            shard_queries = queries.join(thresholds, "query_id", "left").withColumn(
                "shard", _explode_range(first_shard, last_shard)
            )
            nodes = self._nodes.filter(
                F.col("shard").between(first_shard, last_shard)
            ).withColumn("block", _explode_range(0, num_blocks - 1))
            cogrouped = nodes.groupBy("shard", "block").cogroup(
                shard_queries.groupBy("shard", "block")
            )
            hits = cogrouped.applyInArrow(search_shard, _HIT_SCHEMA).unionByName(
                top_k.drop("rank")
            )
            top_k = self._workspace.save(_select_top_k(hits, k), "best")
            first_shard = last_shard + 1
        return top_k


def build_tree(shard: pa.Table) -> pa.Table:
    """Build a shard's ball tree by repeated median splits along the direction between two distant vectors.

    Node n has children 2n and 2n + 1.
    """
    shard = shard.sort_by("vec_id")
    points = _to_padded_matrix(shard["vector"])
    nodes, stack = [], [(1, np.arange(len(points)))]
    while stack:
        node_id, members = stack.pop()
        centre = points[members].mean(axis=0)
        centred = points[members] - centre
        distances = np.linalg.norm(centred, axis=1)
        if len(members) > _LEAF_SIZE:
            left_pivot = centred[distances.argmax()]
            right_pivot = centred[np.linalg.norm(centred - left_pivot, axis=1).argmax()]
            halves = np.array_split(
                members[
                    np.argsort(centred @ (right_pivot - left_pivot), kind="stable")
                ],
                2,
            )
            stack += enumerate(halves, 2 * node_id)
            members = members[:0]
        nodes.append((node_id, centre, distances.max(), members))
    node_ids, centres, radii, members = zip(*nodes)
    offsets, members = lengths_to_offsets(
        [len(leaf) for leaf in members]
    ), np.concatenate(members)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(nodes)),
            "node": node_ids,
            "centre": to_list_column(
                np.concatenate(centres), np.arange(len(nodes) + 1) * points.shape[1]
            ),
            "radius": radii,
            "ids": to_list_column(shard["vec_id"].to_numpy()[members], offsets),
            "points": to_list_column(
                points[members].ravel(), offsets * points.shape[1]
            ),
        }
    )


class TreeSearch:
    """Searches one ball tree for a block of queries (query_id, vector, floor) in a single batched traversal."""

    def __init__(
        self, nodes: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
    ):
        self._row_of = {
            node_id: row for row, node_id in enumerate(nodes["node"].to_pylist())
        }
        self._nodes = nodes
        self._centres = _to_padded_matrix(nodes["centre"])
        self._radii = nodes["radius"].to_numpy()
        self._query_ids = query_block["query_id"].to_numpy()
        self._skip_own_id = skip_own_id
        self._queries = _to_padded_matrix(
            query_block["vector"], self._centres.shape[1]
        ).astype(np.float64)
        self._lengths = np.linalg.norm(self._queries, axis=1)
        self._floors = query_block["floor"].fill_null(_NO_SCORE).to_numpy().copy()
        self._scores = np.full((len(query_block), k), _NO_SCORE)
        self._ids = np.zeros((len(query_block), k), np.int64)
        self.scored_pairs = 0

    def hits(self) -> pa.Table:
        """Return each query's top k vectors that score at least its `floor`, visiting nodes best-first by bound."""
        heap = [(0.0, 1, np.arange(len(self._queries)))] if self._row_of else []
        while heap:
            _, node_id, active = heapq.heappop(heap)
            if 2 * node_id not in self._row_of:
                self._score_leaf(
                    node_id,
                    active[self._bounds(node_id, active) >= self._floors[active]],
                )
                continue
            for child_id in (2 * node_id, 2 * node_id + 1):
                bounds = self._bounds(child_id, active)
                if (meets_threshold := bounds >= self._floors[active]).any():
                    heapq.heappush(
                        heap,
                        (
                            -bounds[meets_threshold].max(),
                            child_id,
                            active[meets_threshold],
                        ),
                    )
        has_score = self._scores != _NO_SCORE
        query_ids = np.repeat(self._query_ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[has_score],
                "score": self._scores[has_score],
            }
        )

    def _bounds(self, node_id: int, active: np.ndarray) -> np.ndarray:
        """Return the upper bound on each active query's score within the node.

        The radius is padded slightly so that rounding error never prunes a tie.
        """
        centre = self._centres[self._row_of[node_id]]
        radius = self._radii[self._row_of[node_id]]
        radius += 1e-9 * (radius + np.abs(centre).sum())
        return self._queries[active] @ centre + self._lengths[active] * radius

    def _score_leaf(self, node_id: int, active: np.ndarray) -> None:
        ids, points = (
            self._nodes[name][self._row_of[node_id]].values.to_numpy()
            for name in ("ids", "points")
        )
        points = points.reshape(len(ids), self._centres.shape[1])
        # Floating point is much faster, and is exact as long as no sum can exceed 2 ** 53.
        fits_float64 = (
            self._lengths[active].max(initial=0) * np.linalg.norm(points, axis=1).max()
            < 2.0**52
        )
        dtype = np.float64 if fits_float64 else np.int64
        scores = (self._queries[active].astype(dtype) @ points.astype(dtype).T).astype(
            np.int64
        )
        self.scored_pairs += scores.size

        is_candidate = scores >= self._floors[active, None]
        if self._skip_own_id:
            is_candidate &= self._query_ids[active, None] != ids
        rows, columns = np.nonzero(is_candidate)
        self._keep_best(active[rows], ids[columns], scores[is_candidate])

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._scores.shape[1]
        updated_idx = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, k)])
        ids = np.append(ids, self._ids[updated_idx])
        scores = np.append(scores, self._scores[updated_idx])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[
            np.flatnonzero(mark_run_starts(query_idx[order]))[:, None] + np.arange(k)
        ]
        self._ids[updated_idx], self._scores[updated_idx] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self._floors[updated_idx] = np.maximum(
            self._floors[updated_idx], self._scores[updated_idx, -1]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last)))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating rows to `width` (default: the longest list)."""
    values, offsets = flatten_list_column(vectors)
    values, (row, column) = values.to_numpy(), ragged_indices(np.diff(offsets))
    matrix = np.zeros(
        (len(vectors), column.max(initial=-1) + 1 if width is None else width),
        values.dtype,
    )
    in_bounds = column < matrix.shape[1]
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix
