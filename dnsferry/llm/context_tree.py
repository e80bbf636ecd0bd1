"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from byte n-gram counts.

A byte is coded as eight binary decisions. Each decision, identified by its bit prefix, has a tree of the contexts in
which it occurred, with one level per preceding byte. A node's weighted probability is the mean of its own
Krichevsky-Trofimov probability and the product of its children's, which mixes all depths in proportion to how well
they explain the counts. These probabilities don't depend on the order of the text, so counts are sufficient.

Subtrees below two bytes of context are weighted in parallel. The levels above have at most 255 * 257 nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.arrays import mark_run_starts, sliding_byte_windows
from dnsferry.llm.blocks import TextBlock
from dnsferry.llm.corpus import get_num_partitions, hash_partition_id

MIN_DEPTH, MAX_DEPTH = 2, 6

# This byte never occurs in valid UTF-8. It pads the context before a text and is the end-of-text symbol.
BOUNDARY_SYMBOL = 0xFF

_NGRAMS_PER_TASK = 1 << 19
_SMALL_LOG_GAMMAS = np.array(
    [math.inf, *(math.lgamma(twice_x / 2) for twice_x in range(1, 128))]
)


def encode_ngrams(block: TextBlock, depth: int) -> np.ndarray:
    """Pack each byte and end-of-text symbol into an integer, with its `depth` context bytes in the lower bits."""
    pad_positions = np.repeat(block.offsets, depth)
    padded = np.insert(block.data, pad_positions, BOUNDARY_SYMBOL)
    is_symbol = np.insert(np.ones(len(block.data), bool), pad_positions, False)
    is_symbol[block.offsets[1:] + depth * np.arange(1, len(block.offsets))] = True
    return (sliding_byte_windows(padded, "<i8")[:-depth] & (1 << 8 * depth + 8) - 1)[
        is_symbol[depth:]
    ]


def symbol_log_probabilities(
    counts_df: DataFrame, num_ngrams: int, depth: int
) -> DataFrame:
    """Compute log10 P(symbol | context) as `value` for `num_ngrams` materialised, distinct n-grams (owner, key, count)."""
    recent_bytes = F.shiftright("key", 8 * (depth - MIN_DEPTH)).bitwiseAND(0xFFFF)
    partition_id = hash_partition_id(
        recent_bytes,
        get_num_partitions(counts_df.sparkSession, num_ngrams, _NGRAMS_PER_TASK),
    )
    subtrees = counts_df.withColumn("part", partition_id).groupBy("part")

    def aggregate_subtrees(ngrams: pa.Table) -> pa.Table:
        parent_levels = [
            level.parents()[0] for level, _, _, _ in _decisions(ngrams, depth)
        ]
        return pa.table(
            {
                name: np.concatenate(values)
                for name, values in zip(_TreeLevel._fields, zip(*parent_levels))
            }
        )

    partial_sums_df = subtrees.applyInArrow(
        aggregate_subtrees, "names long, zeros long, ones long, log_children double"
    )
    totals_df = partial_sums_df.groupBy("names").agg(
        *(F.sum(name).alias(name) for name in _TreeLevel._fields[1:])
    )
    first_level = _TreeLevel(
        *(column.to_numpy() for column in totals_df.toArrow().sort_by("names").columns)
    )

    def predict(ngrams: pa.Table) -> pa.Table:
        log_probability = np.zeros(len(ngrams))
        roots, root_indices = first_level.parents()
        for level, node_indices, bits, probability in _decisions(ngrams, depth):
            node_indices = np.searchsorted(first_level.names, level.names >> 8)[
                node_indices
            ]
            log_probability += np.log10(
                roots.mixed(
                    root_indices[node_indices],
                    bits,
                    first_level.mixed(node_indices, bits, probability),
                )
            )
        return pa.table(
            {"owner": ngrams["owner"], "key": ngrams["key"], "value": log_probability}
        )

    return subtrees.applyInArrow(predict, "owner long, key long, value double")


class _TreeLevel(NamedTuple):
    """Nodes of one tree level, sorted by key (`names`): the decision, then the context bytes, most recent first."""

    names: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def parents(self) -> tuple[_TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        is_first_child = mark_run_starts(self.names >> 8)
        starts = np.flatnonzero(is_first_child)
        log_weighted = np.logaddexp(
            _kt_log_probability(self.zeros, self.ones), self.log_children
        ) - math.log(2)
        sums = (
            np.add.reduceat(values, starts)
            for values in (self.zeros, self.ones, log_weighted)
        )
        return _TreeLevel(self.names[starts] >> 8, *sums), np.cumsum(is_first_child) - 1

    def estimates(self) -> np.ndarray:
        """Return the Krichevsky-Trofimov estimates of P(0) and P(1), with one row per node."""
        return (np.stack([self.zeros, self.ones], axis=1) + 0.5) / (
            self.zeros + self.ones + 1
        )[:, None]

    def mixed(
        self, node_indices: np.ndarray, bits: np.ndarray, child_probability: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's estimate with that of the child on its context path."""
        kt_weight = (
            1
            + np.tanh(
                (_kt_log_probability(self.zeros, self.ones) - self.log_children) / 2
            )
        ) / 2
        return child_probability + kt_weight[node_indices] * (
            self.estimates()[node_indices, bits] - child_probability
        )


def _decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """Weight the subtrees for each bit position, yielding their roots and each n-gram's root index, bit and probability."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    order = np.argsort(keys)
    inverse_order = np.argsort(order)
    counts = counts[order]
    symbols, contexts = np.divmod(keys[order], 1 << 8 * depth)
    for bit_position in reversed(range(8)):
        bits = symbols >> bit_position & 1
        node_keys, node_indices = np.unique(
            (symbols | 256) >> bit_position + 1 << 8 * depth | contexts,
            return_inverse=True,
        )
        zeros, ones = (
            np.bincount(2 * node_indices + bits, counts, 2 * len(node_keys))
            .astype(np.int64)
            .reshape(-1, 2)
            .T
        )
        level = _TreeLevel(node_keys, zeros, ones, _kt_log_probability(zeros, ones))
        probability = level.estimates()[node_indices, bits]
        for _ in range(depth - MIN_DEPTH):
            level, parent_indices = level.parents()
            node_indices = parent_indices[node_indices]
            probability = level.mixed(node_indices, bits, probability)
        yield level, node_indices[inverse_order], bits[inverse_order], probability[
            inverse_order
        ]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of any sequence with the given bit counts."""
    log_gammas = (
        _log_gamma(2 * zeros + 1)
        + _log_gamma(2 * ones + 1)
        - _log_gamma(2 * (zeros + ones + 1))
    )
    return log_gammas - math.log(math.pi)


def _log_gamma(twice_x: np.ndarray) -> np.ndarray:
    """Return log Gamma(twice_x / 2), using a lookup table for small values and Stirling's series otherwise."""
    values = _SMALL_LOG_GAMMAS.take(twice_x, mode="clip")
    large_indices = np.flatnonzero(twice_x >= len(_SMALL_LOG_GAMMAS))
    x = twice_x[large_indices] / 2
    values[large_indices] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return values
