from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dnsferry.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


class ReferenceContextTree:
    """Reference implementation of context-tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """

    def __init__(self, texts: list[bytes], depth: int):
        self._depth = depth
        self._counts = Counter()
        self._children = defaultdict(set)
        self._log_weighted = cache(self._log_weighted)
        for path, bit in (
            decision for text in texts for decision in self._decisions(text)
        ):
            for level in range(1, len(path) + 1):
                self._counts[path[:level], bit] += 1
                self._children[path[: level - 1]].add(path[:level])

    def log10_probability(self, text: bytes) -> float:
        log_weighted = self._log_weighted
        log_ratios = (
            log_weighted(path[:1], path, bit) - log_weighted(path[:1])
            for path, bit in self._decisions(text)
        )
        return sum(log_ratios) / math.log(10)

    def _decisions(self, text: bytes) -> Iterator[tuple[tuple, str]]:
        padded = b"\xff" * self._depth + text + b"\xff"
        for i in range(self._depth, len(padded)):
            bits = f"{padded[i]:08b}"
            yield from (
                (
                    (bits[:bit_index], *reversed(padded[i - self._depth : i])),
                    bits[bit_index],
                )
                for bit_index in range(8)
            )

    def _log_weighted(
        self, node: tuple, path: tuple = (), added_bit: str = ""
    ) -> float:
        zeros, ones = (self._counts[node, bit] + (bit == added_bit) for bit in "01")
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) > self._depth:
            return kt_log_prob
        child_on_path = path[: len(node) + 1]
        children_log_prob = sum(
            map(self._log_weighted, self._children[node] - {child_on_path})
        )
        children_log_prob += (
            self._log_weighted(child_on_path, path, added_bit) if path else 0
        )
        return np.logaddexp(kt_log_prob, children_log_prob) - math.log(2)


def unigram_scores(texts: dict[int, bytes], train_ids: set[int]) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*text.split(), None] for doc_id, text in sorted(texts.items())
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_doc[doc_id])
    denominator = (total := counts.total()) + len(counts) + 1
    base_scores = {
        doc_id: sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        for doc_id, tokens in tokens_by_doc.items()
    }
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(base_scores[doc_id], rel=1e-12),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


@pytest.mark.parametrize("depth", [2, 5])
def test_scores_match_reference_implementations(spark, workspace, depth):
    rng = Random(8)
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS * 2, *(generate_text(rng, 30) for _ in range(12))]
    )
    lowercased = {
        doc_id: (text or "").encode().lower() for doc_id, text in texts.items()
    }
    train_ids = {doc_id for doc_id in texts if doc_id % 5}
    scores_df = score_documents(
        create_corpus_df(spark, texts), workspace, F.col("doc_id") % 5 != 0, depth
    )

    unigram_columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert collect_sorted_rows(scores_df, *unigram_columns) == unigram_scores(
        lowercased, train_ids
    )
    tree = ReferenceContextTree([lowercased[doc_id] for doc_id in train_ids], depth)
    assert collect_sorted_rows(scores_df, "doc_id", "trained", "score") == [
        (
            doc_id,
            doc_id in train_ids,
            pytest.approx(tree.log10_probability(lowercased[doc_id])),
        )
        for doc_id in sorted(texts)
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark, workspace):
    scores_df = score_documents(
        create_corpus_df(spark, {1: "some words", 2: None}),
        workspace,
        F.lit(None).cast("boolean"),
    )
    actual = collect_sorted_rows(
        scores_df, "n_known", "train_tokens", "base_score", "bits_per_byte"
    )
    assert actual == [(0, 0, 0, pytest.approx(8))] * 2
