"""A toxicity classifier that reduces identity-term bias with counterfactual logit pairing.

Abuse often targets groups, so a naive classifier learns that identity terms are toxic. Following Garg et al.,
"Counterfactual fairness in text classification through robustness" (2019), each labelled sentence with an identity
term is paired with a copy that uses another, and the difference d of their logits is penalised by log cosh(d / 2).
For a linear model, this is the logistic loss of the difference of their feature vectors with label 1/2, so the pairs
are treated as ordinary training examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dnsferry.llm.arrays import LOW_BYTE_MASKS, mix64, sum_by_key, sliding_byte_windows
from dnsferry.llm.blocks import ALPHANUMERIC, TextBlock, to_text_block, iter_text_blocks
from dnsferry.llm.corpus import ScratchWorkspace
from dnsferry.llm.features import (
    INTERCEPT_INDEX,
    SparseVectors,
    count_features,
    hash_to_feature_index,
)
from dnsferry.llm.linear import (
    EXAMPLE_SCHEMA,
    FtrlConfig,
    LinearClassifier,
    Vectoriser,
    build_example_batch,
    build_labelled_examples,
    sample_labelled_documents,
)

# Terms for groups of people. A term is only swapped for another in the same tuple.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
        "american",
        "european",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_NUM_FEATURES = 1 << 20
_STEM_BYTE_LENGTHS = range(4, 9)
# A feature that occurs once in this many words gets half its maximum value.
_HALF_WEIGHT_WORD_COUNT = 300
# Wilson interval z-score: a feature is ignored unless its toxic rate is this many standard errors above the base rate.
_EVIDENCE = 3.0


def _count_stems(block: TextBlock) -> tuple[SparseVectors, np.ndarray]:
    """Return counts of words and stems (byte prefixes shared by inflected forms), and each text's word count."""
    block = block.lowered()
    words = block.words(ALPHANUMERIC)
    prefixes = sliding_byte_windows(block.data, "<u8")[words.starts]
    occurrences = [(words.text, words.hashes)]
    for stem_length in _STEM_BYTE_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        occurrences.append(
            (
                words.text[word_indices],
                mix64(prefixes[word_indices] & LOW_BYTE_MASKS[stem_length]),
            )
        )
    text_indices, hashes = map(np.concatenate, zip(*occurrences))
    return (
        count_features(text_indices, hash_to_feature_index(hashes, _NUM_FEATURES)),
        words.counts,
    )


def stem_vectors(block: TextBlock) -> SparseVectors:
    """Vectorise words and stems by saturating term frequency, normalised by length to avoid penalising long texts."""
    counts, lengths = _count_stems(block)
    return counts._replace(
        values=counts.values
        / (counts.values + lengths[counts.text] / _HALF_WEIGHT_WORD_COUNT)
    )


class ToxicityClassifier(LinearClassifier):
    """Classifies text as toxic (label 1) or non-toxic (label 0)."""

    dimensions = _NUM_FEATURES
    vectors = staticmethod(stem_vectors)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        fairness: float = 5.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        trainer: FtrlConfig = FtrlConfig(alpha=4.0, l1=0.0, l2=0.0),
    ) -> ToxicityClassifier:
        """Train on the full text of at most `max_examples` documents listed in `labels` (doc_id, label).

        `fairness` is the weight of a counterfactual pair relative to a labelled document. `identity_terms` lists
        groups of interchangeable terms; each group needs at least two, and each term must be a single lowercase word.
        """
        with ScratchWorkspace(docs.sparkSession) as scratch:
            sample = scratch.save(
                sample_labelled_documents(docs, labels, max_examples, scratch),
                "labelled",
            )
            feature_toxicity = _compute_feature_toxicity(sample)

            def vectorise_scaled(block: TextBlock) -> SparseVectors:
                return stem_vectors(block).scaled(feature_toxicity)

            examples = build_labelled_examples(sample, vectorise_scaled)
            if fairness:
                examples = examples.union(
                    _build_counterfactual_examples(
                        sample, vectorise_scaled, identity_terms, fairness
                    )
                )
            return cls(
                trainer.fit(examples, cls.dimensions, scratch) * feature_toxicity
            )


class IdentitySwapper:
    def __init__(self, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term.encode(): [
                replacement.encode() for replacement in terms if replacement != term
            ]
            for terms in identity_terms
            for term in terms
        }
        self._hashes = (
            to_text_block(pa.array(self._others, pa.binary()))
            .words(ALPHANUMERIC)
            .hashes
        )

    def pairs(self, block: TextBlock) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield (text index, lowercased sentence, counterfactual) for each sentence that contains an identity term."""
        block = block.lowered()
        words = block.words(ALPHANUMERIC)
        for text_index in np.unique(words.text[np.isin(words.hashes, self._hashes)]):
            text_bytes = block.data[
                block.offsets[text_index] : block.offsets[text_index + 1]
            ].tobytes()
            rng = Random(text_bytes)
            for sentence in re.split(rb"[.!?\n]+", text_bytes):
                tokens = re.split(rb"([a-z0-9\x80-\xff]+)", sentence)
                counterfactual = b"".join(
                    rng.choice(self._others.get(token) or [token]) for token in tokens
                )
                if counterfactual != sentence:
                    yield text_index, sentence, counterfactual


def _compute_feature_toxicity(sample: DataFrame) -> np.ndarray:
    """Score each feature's association with toxic text, from 0 to 1.

    Only a few words make a text toxic, and the rest would let the model overfit. Features are therefore scaled by
    how far the Wilson lower bound of their toxic rate exceeds the base rate.
    """

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, toxic_counts = np.zeros((2, _NUM_FEATURES))
        for batch, block in iter_text_blocks(batches):
            stem_counts, _ = _count_stems(block)
            np.add.at(
                totals, stem_counts.features, stem_counts.values.astype(np.float64)
            )
            np.add.at(
                toxic_counts,
                stem_counts.features,
                stem_counts.values * batch["label"].to_numpy()[stem_counts.text],
            )
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "feature": seen_features,
                "uses": totals[seen_features],
                "toxic": toxic_counts[seen_features],
            }
        )

    counts = sample.mapInArrow(
        count_occurrences, "feature long, uses double, toxic double"
    ).groupBy("feature")
    features, totals, toxic_counts = (
        column.to_numpy() for column in counts.sum("uses", "toxic").toArrow().columns
    )
    base_rate = toxic_counts.sum() / (totals.sum() + 1)
    margin = _EVIDENCE * np.sqrt(
        toxic_counts * (1 - toxic_counts / totals) + _EVIDENCE**2 / 4
    )
    lower_bound = (toxic_counts + _EVIDENCE**2 / 2 - margin) / (totals + _EVIDENCE**2)
    scores = np.zeros(_NUM_FEATURES)
    scores[features], scores[INTERCEPT_INDEX] = (
        np.maximum(lower_bound - base_rate, 0) / (1 - base_rate),
        1,
    )
    return scores


def _build_counterfactual_examples(
    sample: DataFrame,
    vectoriser: Vectoriser,
    identity_terms: Sequence[Sequence[str]],
    weight: float,
) -> DataFrame:
    swapper = IdentitySwapper(identity_terms)

    def build_difference_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches):
            if pairs := list(swapper.pairs(block)):
                text_indices, sentences, counterfactuals = zip(*pairs)
                original, swapped = (
                    vectoriser(to_text_block(pa.array(texts)))
                    for texts in (sentences, counterfactuals)
                )
                keys = np.concatenate(
                    [
                        vectors.text << 32 | vectors.features
                        for vectors in (original, swapped)
                    ]
                )
                keys, values = sum_by_key(
                    keys, np.concatenate([original.values, -swapped.values])
                )
                difference = SparseVectors(
                    *np.divmod(keys[values != 0], 1 << 32), values[values != 0]
                )
                index_within_doc = np.arange(len(text_indices)) - np.searchsorted(
                    text_indices, text_indices
                )
                ids = (
                    mix64(batch["doc_id"].to_numpy()[list(text_indices)]).view(np.int64)
                    + index_within_doc
                    + 1
                )
                yield build_example_batch(
                    ids,
                    np.full(len(ids), 0.5),
                    np.full(len(ids), float(weight)),
                    difference,
                    0.0,
                )

    return sample.mapInArrow(build_difference_batches, EXAMPLE_SCHEMA)
