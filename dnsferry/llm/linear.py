"""Logistic regression on hashed features, trained with FTRL-Proximal and scored with sparse dot products.

Uses the follow-the-regularised-leader update of McMahan et al., "Ad click prediction" (2013). Shards are trained in
parallel from a shared state, and their states are averaged after each round (iterative parameter mixing; McDonald,
Hall and Mann, 2010). Only that state, whose size is fixed by the number of features, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.llm.arrays import flatten_list_column, to_list_column, mix64
from dnsferry.llm.batches import lean_batches, lean_group
from dnsferry.llm.blocks import TextBlock, iter_text_blocks
from dnsferry.llm.corpus import hash_partition_id, select_texts, total
from dnsferry.llm.features import INTERCEPT_INDEX, SparseVectors
from dnsferry.storage.workspace import Workspace

EXAMPLE_SCHEMA = "example long, label double, weight double, features array<int>, values array<float>"

Vectoriser = Callable[[TextBlock], SparseVectors]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Return (doc_id, text, label) for up to `max_examples` labelled documents, sampled by a hash of doc_id.

    `labels` has doc_id and label. Nulls and labels other than 0 or 1 are ignored; conflicting labels resolve to 1.
    """
    texts = select_texts(docs)
    labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = workspace.save(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "sample"
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id")


def build_example_batch(
    ids: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    vectors: SparseVectors,
    intercept: float = 1.0,
) -> pa.RecordBatch:
    """Build a batch with `EXAMPLE_SCHEMA`. The ids determine each example's shard and training order within it."""
    starts = np.searchsorted(vectors.text, np.arange(len(ids) + 1))
    offsets = starts + np.arange(len(starts))
    features = to_list_column(
        np.insert(vectors.features.astype(np.int32), starts[:-1], INTERCEPT_INDEX),
        offsets,
    )
    values = to_list_column(
        np.insert(vectors.values.astype(np.float32), starts[:-1], intercept), offsets
    )
    return pa.record_batch(
        {
            "example": ids,
            "label": labels,
            "weight": weights,
            "features": features,
            "values": values,
        }
    )


def build_labelled_examples(sample: DataFrame, vectoriser: Vectoriser) -> DataFrame:
    """Build one training example for each document returned by `sample_labelled_documents`."""

    @lean_batches
    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches):
            yield build_example_batch(
                rows["doc_id"].to_numpy(),
                rows["label"].to_numpy(),
                np.ones(len(rows)),
                vectoriser(block),
            )

    return sample.mapInArrow(vectorise_batches, EXAMPLE_SCHEMA)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: the learning rate alpha / (beta + sqrt(sum of squared gradients)), regularisation and schedule.

    Each shard holds about `shard_values` feature values and trains `passes` epochs in each of `averagings` rounds.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    averagings: int = 2
    passes: int = 3
    shard_values: int = 1 << 22

    def fit(
        self, examples: DataFrame, n_features: int, workspace: Workspace
    ) -> np.ndarray:
        """Fit weights to `EXAMPLE_SCHEMA` rows. Returns all zeros if there are no examples."""
        examples = workspace.save(examples, "examples")
        n_shards = total(examples, F.size("features")) // self.shard_values + 1
        shards = examples.withColumn(
            "shard", hash_partition_id("example", n_shards)
        ).groupBy("shard")
        state = np.zeros((2, n_features))
        for round_idx in range(self.averagings):
            deltas = shards.applyInArrow(
                self._trainer(state, round_idx),
                "feature long, pull double, squares double",
            )
            sums = deltas.groupBy("feature").sum("pull", "squares").toArrow()
            state[:, sums[0].to_numpy()] += (
                np.array([sums[1].to_numpy(), sums[2].to_numpy()]) / n_shards
            )
        return self._weights(*state)

    def _weights(
        self, linear_terms: np.ndarray, squared_grads: np.ndarray
    ) -> np.ndarray:
        """Compute the weights that minimise the cumulative linearised loss plus regularisation."""
        return (np.clip(linear_terms, -self.l1, self.l1) - linear_terms) / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )

    def _trainer(
        self, state: np.ndarray, round_idx: int
    ) -> Callable[[pa.Table], pa.Table]:
        """Build a function that trains on one shard and returns its state delta."""
        active_idx = np.flatnonzero(state[1])
        n_features = state.shape[1]
        initial_state = state[:, active_idx]

        @lean_group
        def train_shard(shard: pa.Table) -> pa.Table:
            linear_terms, squared_grads = local_state = np.zeros((2, n_features))
            local_state[:, active_idx] = initial_state
            ids, labels, sample_weights = (
                shard[name].to_numpy() for name in ("example", "label", "weight")
            )
            (features, offsets), (values, _) = flatten_list_column(
                shard["features"]
            ), flatten_list_column(shard["values"])
            features = features.to_numpy()
            values = values.to_numpy()
            for epoch in range(round_idx * self.passes, (round_idx + 1) * self.passes):
                for row in np.argsort(mix64(mix64(ids) + epoch)).tolist():
                    row_slice = slice(offsets[row], offsets[row + 1])
                    feature_idx = features[row_slice].astype(np.intp)
                    x = values[row_slice].astype(np.float64)
                    z = linear_terms[feature_idx]
                    n = squared_grads[feature_idx]
                    weights = self._weights(z, n)
                    gradient = (
                        sample_weights[row] * (_sigmoid(weights @ x) - labels[row]) * x
                    )
                    squared_grads[feature_idx] = new_n = n + gradient * gradient
                    linear_terms[feature_idx] = (
                        z
                        + gradient
                        - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                    )
            local_state[:, active_idx] -= initial_state
            updated_idx = np.flatnonzero(local_state.any(axis=0))
            return pa.table(
                {
                    "feature": updated_idx,
                    "pull": linear_terms[updated_idx],
                    "squares": squared_grads[updated_idx],
                }
            )

        return train_shard


class LinearClassifier:
    """Base class for linear models over hashed text features. Subclasses define feature extraction and training."""

    dimensions: int
    vectors: Vectoriser

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score), where score is the probability of label 1 based only on the document's full text.

        A text without words is scored by the intercept alone, and a model trained without labels always predicts 0.5.
        Malformed rows are handled according to the package conventions.
        """
        weights, vectoriser = self.weights, self.vectors

        @lean_batches
        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, block in iter_text_blocks(batches):
                scores = _sigmoid(
                    weights[INTERCEPT_INDEX] + vectoriser(block).dot(weights, len(rows))
                )
                yield pa.record_batch({"doc_id": rows["doc_id"], "score": scores})

        return select_texts(docs).mapInArrow(predict, "doc_id long, score double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights to a new Parquet table."""
        nonzero_idx = np.flatnonzero(self.weights)
        spark.createDataFrame(
            pa.table({"feature": nonzero_idx, "weight": self.weights[nonzero_idx]})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearClassifier:
        stored = spark.read.parquet(path).toArrow()
        weights = np.zeros(cls.dimensions)
        weights[stored["feature"].to_numpy()] = stored["weight"].to_numpy()
        return cls(weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
