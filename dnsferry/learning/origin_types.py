"""Classify origins by their lookup behaviour to fill in missing identity types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.domains import base_domain, host_name
from dnsferry.functions.ids import origin_number
from dnsferry.functions.times import is_weekend, utc_day
from dnsferry.learning.tokens import TokenClassifier


def label_origin_types(
    logs: DataFrame, identities: DataFrame, min_lookups: int = 20
) -> DataFrame:
    """Return origins with at least `min_lookups` lookups, with their identities' lowest type ID as `known_type`."""
    lookup_counts = (
        logs.filter(F.col("origin_id").isNotNull()).groupBy("origin_id").count()
    )
    by_origin = identities.groupBy(origin_number(F.col("origin_id")).alias("origin_id"))
    known_types = by_origin.agg(F.min("origin_type_id").alias("known_type"))
    return (
        lookup_counts.filter(F.col("count") >= min_lookups)
        .drop("count")
        .join(known_types, "origin_id", "left")
    )


def extract_origin_features(logs: DataFrame) -> DataFrame:
    """Return distinct (item, token) feature rows for each origin, derived only from its lookups.

    Features are queried domains (devices of one type contact the same vendors), client IP count (a network has
    more addresses than a laptop) and weekend traffic share (servers stay active at weekends).
    """
    lookups = logs.filter(F.col("origin_id").isNotNull()).withColumnRenamed(
        "origin_id", "item"
    )
    domain_token = _make_token("domain", base_domain(host_name(F.col("qname"))))
    domain_features = lookups.select(
        "item", F.explode(F.array_compact(F.array(domain_token))).alias("token")
    ).distinct()
    aggregate_tokens = F.array(
        _make_token(
            "addresses", F.floor(2 * F.log2(1 + F.count_distinct("client_ip")))
        ),
        _make_token(
            "weekend", F.floor(5 * F.avg(is_weekend(utc_day(F.col("ts"))).cast("int")))
        ),
    )
    aggregate_features = lookups.groupBy("item").agg(
        F.array_compact(aggregate_tokens).alias("traits")
    )
    return domain_features.unionByName(
        aggregate_features.select("item", F.explode("traits").alias("token"))
    )


class OriginTypeModel:
    """Predicts an origin's type from the output of `extract_origin_features`. The model is stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._classifier = TokenClassifier(spark, path)

    def fit(self, origins: DataFrame, features: DataFrame) -> None:
        """Train on unique (origin_id, known_type) rows."""
        labels = origins.select(
            F.col("origin_id").alias("item"), F.col("known_type").alias("label")
        )
        self._classifier.fit(labels, features)

    def predict(self, origins: DataFrame, features: DataFrame) -> DataFrame:
        """Add a `predicted_type` column. Expects one row per origin."""
        predictions = self._classifier.predict(
            origins.withColumnRenamed("origin_id", "item"), features
        )
        return predictions.withColumnsRenamed(
            {"item": "origin_id", "predicted": "predicted_type"}
        )


def _make_token(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(f"{prefix}:"), value.cast("string"))
