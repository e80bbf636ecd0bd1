"""Near-duplicate detection by exact Jaccard similarity of word shingles, using a grouped prefix-filter join.

Based on Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). When all shingle sets are sorted in the
same global order, the prefixes of two similar sets must share a shingle. Sets are grouped by prefix and size, pairs
of groups are pruned with size and positional filters, and the remaining candidates are verified.

Shingles are ordered by ascending document frequency, and a shingle unique to one set cannot match. Most documents
therefore share no prefix shingle with any other, and are pruned before their shingles are exploded into rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.arrays import mark_run_starts
from dnsferry.llm.batches import lean_batches
from dnsferry.llm.blocks import TextBlock, iter_text_blocks
from dnsferry.llm.corpus import (
    ScratchWorkspace,
    documents,
    hint_shuffle_join,
    filter_by_doc_ids,
    select_texts,
    total,
)
from dnsferry.llm.exchange import make_records, find_shared_key_entries
from dnsferry.llm.linking import (
    Similarity,
    find_linked_components,
    find_linked_pairs,
    join_pair_values,
)
from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace

_SHINGLE_LAYOUT = np.dtype([("key", "<i8"), ("doc_id", "<i8")])


def find_similar_components(
    docs: DataFrame, workspace: Workspace, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least `threshold`.

    Each document is represented by its set of `words`-word shingles, compared by 64-bit hash. Text is split on ASCII
    whitespace and A-Z is lowercased. A shorter text yields a single shingle. A text without words has an empty set
    and matches nothing. Returns (doc_id, n_shingles, component_id) for each document, where component_id is the
    smallest doc_id in its component. Malformed rows are handled according to the package conventions.
    """
    with ScratchWorkspace(docs.sparkSession) as scratch:
        return workspace.save(
            _PrefixJoin(docs, words, threshold, scratch).components(),
            "similar_components",
        )


def find_similar_pairs(
    docs: DataFrame, workspace: Workspace, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all edges of `find_similar_components` as (a, b, similarity), and a (doc_id, original) mapping.

    Documents with identical sets are represented by `original`, their smallest doc_id. A cluster of distinct near
    duplicates yields a quadratic number of pairs, so prefer `find_similar_components` if only clusters are needed.
    """
    with ScratchWorkspace(docs.sparkSession) as scratch:
        pairs, members = _PrefixJoin(docs, words, threshold, scratch).pairs()
        return workspace.save(pairs, "similar_pairs"), workspace.save(
            members, "originals"
        )


def remove_near_duplicates(
    docs: DataFrame, workspace: Workspace, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest doc_id in each `find_similar_components` cluster, with all its columns."""
    representatives = find_similar_components(docs, workspace, words, threshold).filter(
        "doc_id = component_id"
    )
    return filter_by_doc_ids(documents(docs), representatives, workspace)


def _build_shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, sorted by text index and then hash."""
    text_idx, shingles = block.lowered().words().ngrams(words)
    for start, end in pairwise(
        np.searchsorted(text_idx, np.arange(len(block.offsets))).tolist()
    ):
        shingles[start:end].sort()
    is_distinct = mark_run_starts(shingles) | mark_run_starts(text_idx)
    return text_idx[is_distinct], shingles[is_distinct]


class _PrefixJoin:
    def __init__(
        self, docs: DataFrame, words: int, threshold: float, scratch: ScratchWorkspace
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )
        self._texts = select_texts(docs)
        self._words = words
        self._scratch = scratch
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        # A set can be pruned once it has enough unique shingles to fill its prefix. Hashes up to this cutoff
        # sample about twice the prefix length. Sets that the sample does not prune are processed in full.
        self._last_probed = min(int(2 * (1 - threshold) * 2**64), 2**64 - 1)

    def components(self) -> DataFrame:
        set_sizes = self._sized_sets()
        labels = find_linked_components(*self._prefixes(set_sizes), self._scratch)
        labels = skew_join(
            labels,
            labels.groupBy("component").agg(F.min("id").alias("first")),
            "component",
        )
        labelled = set_sizes.join(
            labels.withColumnRenamed("id", "original"), "original", "left"
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("first", "original").alias("component_id"),
        )

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        set_sizes = self._sized_sets()
        return find_linked_pairs(
            *self._prefixes(set_sizes), self._scratch
        ), set_sizes.select("doc_id", "original")

    def _prefixes(self, set_sizes: DataFrame) -> tuple[DataFrame, Similarity]:
        """Return the candidate sets, keyed by their shared prefix shingles, and the `Similarity` that compares them."""
        sets = self._ordered_sets(
            self._linkable(set_sizes.filter("doc_id = original AND n_shingles > 0"))
        )
        prefix_length = F.col("shared") - self._least_overlap(F.col("n_shingles")) + 1
        prefixes = sets.select(
            F.col("doc_id").alias("id"),
            F.slice("shingles", 1, prefix_length.cast("int")).alias("keys"),
            F.struct("n_shingles", "shared").alias("traits"),
        )
        similarity = Similarity(
            self._hub_order, self._may_link, lambda pairs: self._verified(pairs, sets)
        )
        return self._scratch.save(prefixes, "prefixes"), similarity

    def _sized_sets(self) -> DataFrame:
        """Return (doc_id, n_shingles, probed, original), where `original` is the smallest doc_id with the same set."""
        words = self._words
        max_probe_hash = self._last_probed

        @lean_batches
        def summarise_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, block in iter_text_blocks(batches):
                text_idx, shingles = _build_shingle_sets(block, words)
                offsets = np.searchsorted(text_idx, np.arange(len(rows) + 1))
                n_probed = np.bincount(
                    text_idx[shingles <= max_probe_hash], minlength=len(rows)
                )
                digests = [
                    hashlib.sha256(shingles[start:end]).digest()
                    for start, end in pairwise(offsets.tolist())
                ]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "n_shingles": np.diff(offsets),
                        "probed": n_probed,
                        "digest": digests,
                    }
                )

        schema = "doc_id long, n_shingles long, probed long, digest binary"
        sets = self._scratch.save(
            self._texts.mapInArrow(summarise_sets, schema), "summaries"
        )
        joined = skew_join(
            sets,
            hint_shuffle_join(
                sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
            ),
            "digest",
        )
        original = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
            F.col("doc_id")
        )
        return self._scratch.save(
            joined.select("doc_id", "n_shingles", "probed", original.alias("original")),
            "sizes",
        )

    def _linkable(self, originals: DataFrame) -> DataFrame:
        """Filter out the `originals` that have too many unique shingles to be similar to any other set."""
        words = self._words
        max_probe_hash = self._last_probed

        def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for rows, block in iter_text_blocks(batches):
                text_idx, shingles = _build_shingle_sets(block, words)
                probe_idx = np.flatnonzero(shingles <= max_probe_hash)
                yield make_records(
                    _SHINGLE_LAYOUT,
                    shingles[probe_idx],
                    rows["doc_id"].to_numpy()[text_idx[probe_idx]],
                )

        texts = filter_by_doc_ids(self._texts, originals, self._scratch)
        with ScratchWorkspace(texts.sparkSession) as exchange:
            shared = find_shared_key_entries(
                texts,
                emit_probes,
                _SHINGLE_LAYOUT,
                total(originals, "probed"),
                exchange,
            )
            with_counts = originals.join(
                shared.groupBy("doc_id").count(), "doc_id", "left"
            )
            n_unique = F.col("probed") - F.coalesce("count", F.lit(0))
            candidates = with_counts.filter(
                F.col("n_shingles") - n_unique
                >= self._least_overlap(F.col("n_shingles"))
            )
            return self._scratch.save(
                candidates.select("doc_id", "n_shingles"), "linkable"
            )

    def _ordered_sets(self, candidates: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, shared, shingles), listing only each set's shared shingles, rarest first."""
        words = self._words

        @lean_batches
        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, block in iter_text_blocks(batches):
                text_idx, shingles = _build_shingle_sets(block, words)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(text_idx),
                        "shingle": shingles.view(np.int64),
                    }
                )

        texts = filter_by_doc_ids(self._texts, candidates, self._scratch)
        postings = texts.mapInArrow(explode_shingles, "doc_id long, shingle long")
        postings = skew_join(
            postings,
            hint_shuffle_join(postings.groupBy("shingle").count().filter("count > 1")),
            "shingle",
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        sets = postings.groupBy("doc_id").agg(
            F.count("*").alias("shared"), sorted_shingles.alias("shingles")
        )
        sets = sets.join(candidates, "doc_id").filter(
            F.col("shared") >= self._least_overlap(F.col("n_shingles"))
        )
        return self._scratch.save(sets, "sets")

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        paired_sets = filter_by_doc_ids(
            sets,
            pairs.select(F.explode(F.array("a", "b")).alias("doc_id")),
            self._scratch,
        )
        values = paired_sets.select(
            F.col("doc_id").alias("id"),
            F.struct("n_shingles", "shingles").alias("value"),
        )
        # The explode generator blocks predicate pushdown, so each intersection is computed only once.
        overlap_expr = F.explode(
            F.array(
                F.size(F.array_intersect("value_a.shingles", "value_b.shingles")).cast(
                    "long"
                )
            )
        )
        overlap = F.col("overlap")
        left = F.col("value_a")
        right = F.col("value_b")
        edges = (
            join_pair_values(pairs, values)
            .withColumn("overlap", overlap_expr)
            .filter(self._is_enough(overlap, left, right))
        )
        similarity = (
            overlap / (left["n_shingles"] + right["n_shingles"] - overlap)
        ).alias("similarity")
        return edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), similarity
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to reach the similarity threshold."""
        return F.call_function(
            "div", size * self._part + (self._whole - 1), F.lit(self._whole)
        )

    def _is_enough(self, overlap: Column, left: Column, right: Column) -> Column:
        return (
            overlap * self._whole
            >= (left["n_shingles"] + right["n_shingles"] - overlap) * self._part
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        """Apply the positional filter: overlap is bounded by the shorter suffix from the first shared shingle."""
        return self._is_enough(
            F.least(self._remainder(left), self._remainder(right)),
            left["traits"],
            right["traits"],
        )

    def _hub_order(self, posting: Column) -> Column:
        return -self._remainder(posting) / posting["traits"]["n_shingles"]

    @staticmethod
    def _remainder(posting: Column) -> Column:
        return posting["traits"]["shared"] - posting["position"]
