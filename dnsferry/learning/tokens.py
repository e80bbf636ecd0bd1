"""A classifier that predicts an item's label by weighted voting over its feature tokens.

Features are (item, token) rows rather than vectors, and the model is a table rather than a matrix. A gateway with
millions of tokens is therefore never collected into one row, and no feature hashing or vocabulary limit is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dnsferry.operators.skew import repartition_by_entry_count, skew_join

# Added to every item. Its small weights encode the class priors, which act as a fallback when no other token is known.
_BIAS_TOKEN = ""
_BIAS_TOKEN_WEIGHT = 0.001
_HOLDOUT_MODULUS = 5


def is_held_out(key: Column) -> Column:
    """Return whether an item is in the 20% holdout set, which is excluded from training to measure accuracy."""
    return F.crc32(key.cast("string").cast("binary")) % _HOLDOUT_MODULUS == 0


class TokenClassifier:
    """A classifier stored at `path` as a Parquet table of (token, label, weight)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def fit(self, labels: DataFrame, tokens: DataFrame, caution: float = 5.0) -> None:
        """Train on unique (item, label) and (item, token) rows, and save the model.

        Each (token, label) weight is the cube of the label's share of the token's items, smoothed by adding
        `caution` to the denominator. One frequent, discriminative token thus outweighs many rare or uninformative
        ones, and an item with nearly every token doesn't bias all predictions towards its label.
        """
        count = F.col("count")
        label_share = count / (F.sum(count).over(Window.partitionBy("token")) + caution)
        # Spark estimates exploded tokens at their pre-explode size and would broadcast them without the merge hint.
        token_label_counts = (
            skew_join(tokens, labels.hint("merge"), "item")
            .groupBy("token", "label")
            .count()
        )
        token_weights = token_label_counts.select(
            "token", "label", (label_share**3).alias("weight")
        )
        prior = (_BIAS_TOKEN_WEIGHT * count / labels.agg(F.count("*")).scalar()).alias(
            "weight"
        )
        priors = (
            labels.groupBy("label")
            .count()
            .select(F.lit(_BIAS_TOKEN).alias("token"), "label", prior)
        )
        token_weights.unionByName(priors).write.parquet(self._path)

    def predict(self, items: DataFrame, tokens: DataFrame) -> DataFrame:
        """Add `predicted`, the highest-scoring label, or null if the model is empty. Expects one row per item."""
        model = self._spark.read.parquet(self._path)
        token_weights = model.groupBy("token").agg(
            F.collect_list(F.struct("label", "weight")).alias("votes")
        )
        token_weights = token_weights.select(
            "token",
            F.col("votes.label").alias("labels"),
            F.col("votes.weight").alias("weights"),
        )
        item_tokens = skew_join(
            tokens, items.select("item").hint("merge"), "item", "left_semi"
        )
        tokens_with_bias = item_tokens.unionByName(
            items.select("item", F.lit(_BIAS_TOKEN).alias("token"))
        )
        # Shuffle each token's weights as a single row and explode them only in the task that sums the item's scores.
        weighted_tokens = skew_join(
            tokens_with_bias, token_weights.hint("merge"), "token"
        ).drop("token")
        weighted_tokens = repartition_by_entry_count(
            weighted_tokens,
            items.count() * model.filter(F.col("token") == _BIAS_TOKEN).count(),
            "item",
        )
        weights = weighted_tokens.select(
            "item", "weights", F.posexplode("labels").alias("at", "label")
        )
        weights = weights.withColumn("weight", F.get("weights", "at"))
        # Round so that floating-point summation order doesn't affect tie-breaking.
        scores = weights.groupBy("item", "label").agg(
            F.round(F.sum("weight"), 9).alias("score")
        )
        predictions = scores.groupBy("item").agg(
            F.max(F.struct("score", "label"))["label"].alias("predicted")
        )
        return items.join(predictions, "item", "left")
