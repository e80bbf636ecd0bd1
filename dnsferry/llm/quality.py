"""Text quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.arrays import mark_run_starts, mix64
from dnsferry.llm.blocks import TextBlock, Words
from dnsferry.llm.corpus import ScratchWorkspace, documents, filter_by_doc_ids
from dnsferry.llm.features import SparseVectors, count_features, hash_to_feature_index
from dnsferry.llm.linear import (
    FtrlConfig,
    LinearClassifier,
    build_labelled_examples,
    sample_labelled_documents,
)
from dnsferry.storage.workspace import Workspace

_DIMENSIONS = 1 << 18
_NGRAM_SIZES = (1, 2)


def _classify_byte(byte: int) -> int:
    """Map a byte to its class: "a" (lowercase or non-ASCII), "A" (uppercase), "0" (digit), or otherwise itself."""
    char = bytes([byte])
    return ord(
        "a"
        if byte >= 128 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.int64)


def _extract_word_shapes(block: TextBlock, words: Words) -> Words:
    """Hash each word's shape: the classes of its first and last two bytes, and whether it repeats the previous word."""
    last_positions = words.starts + words.lengths - 1
    shapes = ~(mark_run_starts(words.hashes) | mark_run_starts(words.text))
    for positions in (
        words.starts,
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    ):
        shapes = shapes * 256 + _BYTE_CLASSES[block.data[positions]]
    return words._replace(hashes=mix64(shapes))


def ngram_vectors(block: TextBlock) -> SparseVectors:
    """Build unigram and bigram features from words and word shapes. Shapes generalise to words unseen in training.

    Each value is sqrt(feature count / word count), so a text's length does not affect its score.
    """
    words = block.words()
    ngrams = [
        tokens.ngrams(size)
        for tokens in (words, _extract_word_shapes(block, words))
        for size in _NGRAM_SIZES
    ]
    text_idx, hashes = map(np.concatenate, zip(*ngrams))
    counts = count_features(text_idx, hash_to_feature_index(hashes, _DIMENSIONS))
    return counts._replace(values=np.sqrt(counts.values / words.counts[counts.text]))


class QualityClassifier(LinearClassifier):
    """Classifies text as high quality (label 1) or low quality (label 0)."""

    dimensions = _DIMENSIONS
    vectors = staticmethod(ngram_vectors)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        trainer: FtrlConfig = FtrlConfig(),
    ) -> QualityClassifier:
        """Train on the full text of up to `max_examples` documents that appear in `labels` (doc_id, label)."""
        with ScratchWorkspace(docs.sparkSession) as scratch:
            examples = build_labelled_examples(
                sample_labelled_documents(docs, labels, max_examples, scratch),
                cls.vectors,
            )
            return cls(trainer.fit(examples, cls.dimensions, scratch))

    def accepted(
        self, docs: DataFrame, workspace: Workspace, min_score: float
    ) -> DataFrame:
        """Return the documents scoring at least `min_score`, with all columns. An untrained model accepts them all."""
        if not self.weights.any():
            return documents(docs)
        return filter_by_doc_ids(
            documents(docs),
            self.score(docs).filter(F.col("score") >= min_score),
            workspace,
        )
