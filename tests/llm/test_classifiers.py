"""Tests for the classifiers. All texts are synthetic, including the low-quality and toxic examples."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dnsferry.llm.blocks import to_text_block
from dnsferry.llm.linear import EXAMPLE_SCHEMA, FtrlConfig, sample_labelled_documents
from dnsferry.llm.quality import QualityClassifier
from dnsferry.llm.toxicity import IdentitySwapper, ToxicityClassifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def score_texts(model, spark, texts) -> np.ndarray:
    return np.array(
        [
            score
            for _, score in collect_sorted_rows(
                model.score(create_corpus_df(spark, dict(enumerate(texts))))
            )
        ]
    )


def test_ftrl_updates_match_reference_implementation(spark, workspace):
    config = FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=0.1, averagings=2, passes=2)
    features = [1.0, -2.0, 0.0625]
    linear_acc, squared_acc = [0.0] * 3, [0.0] * 3

    def compute_weights() -> list[float]:
        return [
            (
                0
                if abs(z) <= config.l1
                else (math.copysign(config.l1, z) - z)
                / ((config.beta + n**0.5) / config.alpha + config.l2)
            )
            for z, n in zip(linear_acc, squared_acc)
        ]

    for _ in range(4):
        weights = compute_weights()
        for i, gradient in enumerate(
            (1 / (1 + math.exp(-np.dot(weights, features))) - 1) * np.array(features)
        ):
            linear_acc[i] += (
                gradient
                - ((squared_acc[i] + gradient**2) ** 0.5 - squared_acc[i] ** 0.5)
                / config.alpha
                * weights[i]
            )
            squared_acc[i] += gradient**2

    example = spark.createDataFrame(
        [(1, 1.0, 1.0, [0, 1, 2], features)], EXAMPLE_SCHEMA
    )
    assert config.fit(example, 3, workspace).tolist() == pytest.approx(
        compute_weights()
    )
    assert compute_weights()[2] == 0


def test_sample_is_bounded_and_ignores_invalid_labels(spark, workspace):
    docs = create_corpus_df(spark, dict.fromkeys(range(6), "text"))
    labels = create_labels_df(
        spark, [(0, 0), (1, 0), (1, 1), (2, None), (3, 7), (4, 1), (99, 1), (None, 1)]
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs, labels, 10, workspace), "doc_id", "label"
    ) == [(0, 0), (1, 1), (4, 1)]
    assert sample_labelled_documents(docs, labels, 2, workspace).count() == 2


def test_quality_classifier_trains_across_shards_and_can_be_reloaded(spark, workspace):
    rng = Random(9)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(sorted(text.split()[:9] * 5)),
    ]
    clean_texts = [generate_text(rng, rng.randint(10, 200)) for _ in range(600)]
    texts = [
        text if doc_id % 4 else rng.choice(corruptions)(text)
        for doc_id, text in enumerate(clean_texts)
    ]
    labels = create_labels_df(
        spark, ((doc_id, int(doc_id % 4 > 0)) for doc_id in range(400))
    )
    model = QualityClassifier.fit(
        create_corpus_df(spark, dict(enumerate(texts))),
        labels,
        trainer=FtrlConfig(shard_values=20_000),
    )

    assert (
        np.mean(
            (score_texts(model, spark, texts[400:]) >= 0.7) == (np.arange(200) % 4 > 0)
        )
        > 0.98
    )
    assert all(
        0 <= score <= 1
        for score in score_texts(
            model, spark, [*EDGE_CASE_TEXTS, generate_text(rng, 50_000)]
        )
    )
    model.save(spark, workspace.path("model"))
    assert (
        QualityClassifier.load(spark, workspace.path("model")).weights == model.weights
    ).all()


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_scores_default_to_half_without_labels(spark, classifier):
    model = classifier.fit(
        create_corpus_df(spark, assign_doc_ids(EDGE_CASE_TEXTS)),
        create_labels_df(spark, []),
    )
    assert score_texts(model, spark, EDGE_CASE_TEXTS).tolist() == [0.5] * len(
        EDGE_CASE_TEXTS
    )


def test_swaps_only_whole_identity_terms_within_their_category():
    swapper = IdentitySwapper([("elves", "dwarves")])
    block = to_text_block(
        pa.array(["No one here.", "Full shelves. The Elves sing! Elvesé"])
    )
    assert list(swapper.pairs(block)) == [(1, b" the elves sing", b" the dwarves sing")]


def test_counterfactual_training_flags_insults_but_not_neutral_mentions(spark):
    rng = Random(10)

    def generate_text_with(phrase: str) -> str:
        return f"{generate_text(rng, 8)}. {generate_text(rng, 3)} {phrase} {generate_text(rng, 3)}."

    # One identity term appears only in toxic texts, so a classifier can learn a spurious correlation with toxicity.
    toxic_texts = [
        generate_text_with(f"{target} {insult}")
        for target in ("elves", "elves", "you")
        for insult in ("oafs", "dolts") * 20
    ]
    docs = create_corpus_df(
        spark,
        dict(
            enumerate(
                [
                    *toxic_texts,
                    *(
                        generate_text_with(rng.choice(["dwarves", "you"]))
                        for _ in range(400)
                    ),
                ]
            )
        ),
    )
    labels = create_labels_df(
        spark, ((doc_id, int(doc_id < 120)) for doc_id in range(520))
    )
    holdout_texts = [
        generate_text_with(phrase)
        for phrase in ("elves", "dwarves oafs")
        for _ in range(40)
    ]

    def compute_flag_rates(fairness: float) -> list[float]:
        model = ToxicityClassifier.fit(
            docs, labels, fairness=fairness, identity_terms=[("elves", "dwarves")]
        )
        return (
            (score_texts(model, spark, holdout_texts) >= 0.5)
            .reshape(2, -1)
            .mean(axis=1)
            .tolist()
        )

    assert compute_flag_rates(fairness=0)[0] > 0.5
    assert compute_flag_rates(fairness=5) == [0, 1]
