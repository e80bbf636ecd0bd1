"""Predict threat scores and content categories from the lexical features of domain names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.times import HOUR, MICROS, micros_between
from dnsferry.functions.verdicts import is_threat
from dnsferry.learning.tokens import TokenClassifier
from dnsferry.operators.names import with_hosts
from dnsferry.operators.skew import repartition_by_entry_count, repartition_across_cores
from dnsferry.storage.files import Folder

# Arguments to `translate` that map vowels, consonants and digits to the character classes V, C and D.
_CHAR_CLASS_TRANSLATION = (
    "aeiou" + "bcdfghjklmnpqrstvwxyz" + "0123456789",
    "V" * 5 + "C" * 21 + "D" * 10,
)
# Estimated number of n-grams per domain name, used to size partitions.
_SYLLABLES_PER_NAME = 32


def char_ngrams(text: Column, sizes: Sequence[int]) -> Column:
    """Return character n-grams of each size from `text` padded with '^' and '$'. Trailing n-grams may be shorter."""

    def extract_ngrams(padded: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(padded))
        return F.flatten(
            F.transform(
                positions,
                lambda pos: F.array(
                    *(F.substring(padded, pos, size) for size in sizes)
                ),
            )
        )

    # Wrap the text in a single-element array so it is evaluated once instead of once per n-gram.
    return F.transform(F.array(F.concat(F.lit("^"), text, F.lit("$"))), extract_ngrams)[
        0
    ]


def label_threat_domains(logs: DataFrame, cutoff_seconds: int = 72 * HOUR) -> DataFrame:
    """Label each base domain with `is_threat` and `is_new` (first seen at least `cutoff_seconds` after the logs start).

    NXDOMAIN lookups are excluded because nonexistent domains have no verdict.
    """
    lookups = with_hosts(logs.filter(~F.col("handling").eqNullSafe("nxdomain")))
    domains = lookups.groupBy("base_domain").agg(
        F.bool_or(is_threat(F.col("handling"))).alias("is_threat"),
        F.min("batch_hour").alias("first_seen"),
    )
    elapsed_micros = micros_between(
        logs.agg(F.min("batch_hour")).scalar(), F.col("first_seen")
    )
    return domains.select(
        "base_domain",
        "is_threat",
        (elapsed_micros >= cutoff_seconds * MICROS).alias("is_new"),
    )


class ThreatNameModel:
    """Logistic regression on a domain's character and character-class n-grams, stored in the directory `path`."""

    _FEATURES = 1 << 14

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def fit(self, domains: DataFrame) -> None:
        """Train on (base_domain, is_threat) rows, falling back to a constant score if either class is missing."""
        if self._folder.glob("*"):
            raise FileExistsError(
                f"{self._folder.root} isn't empty; give each model a folder of its own"
            )
        threat_rate = domains.agg(F.avg(F.col("is_threat").cast("double"))).first()[0]
        if threat_rate in (None, 0, 1):
            self._folder.write_text(
                "constant", str(0.5 if threat_rate is None else threat_rate)
            )
            return
        training_data = self._with_features(domains).select(
            "features", F.col("is_threat").cast("double").alias("label")
        )
        estimator = LogisticRegression(
            regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
        )
        try:
            estimator.fit(training_data.persist()).save(self._folder.path("regression"))
        finally:
            training_data.unpersist()

    def score(self, domains: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that `base_domain` is malicious."""
        if self._folder.exists("constant"):
            return domains.withColumn(
                "score", F.lit(float(self._folder.read_text("constant")))
            )
        scored = LogisticRegressionModel.load(
            self._folder.path("regression")
        ).transform(self._with_features(domains))
        return scored.select(
            *domains.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )

    def _with_features(self, domains: DataFrame) -> DataFrame:
        domain = F.col("base_domain")
        # Algorithmically generated (DGA) domains have distinctive patterns of consonants, vowels and digits.
        char_classes = F.translate(domain, *_CHAR_CLASS_TRANSLATION)
        ngrams = F.concat(
            char_ngrams(domain, (1, 2, 3)), char_ngrams(char_classes, (1, 2, 3, 4, 5))
        )
        hasher = HashingTF(
            inputCol="groups",
            outputCol="features",
            numFeatures=self._FEATURES,
            binary=True,
        )
        return hasher.transform(
            repartition_across_cores(domains, "base_domain").withColumn(
                "groups", ngrams
            )
        )


def label_domain_categories(logs: DataFrame) -> DataFrame:
    """Label each base domain with `known_category`, the minimum category across its lookups, or null if none."""
    return (
        with_hosts(logs)
        .groupBy("base_domain")
        .agg(F.min(F.array_min("categories")).alias("known_category"))
    )


class CategoryModel:
    """Predicts a domain's content category from its character n-grams. The model is stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._classifier = TokenClassifier(spark, path)

    def fit(self, domains: DataFrame) -> None:
        """Train on unique (base_domain, known_category) rows."""
        labels = domains.select(
            F.col("base_domain").alias("item"), F.col("known_category").alias("label")
        )
        self._classifier.fit(labels, self._syllables(labels))

    def predict(self, domains: DataFrame) -> DataFrame:
        """Add a `predicted_category` column. Expects one row per base domain."""
        items = domains.withColumnRenamed("base_domain", "item")
        predictions = self._classifier.predict(items, self._syllables(items))
        return predictions.withColumnsRenamed(
            {"item": "base_domain", "predicted": "predicted_category"}
        )

    @staticmethod
    def _syllables(items: DataFrame) -> DataFrame:
        leftmost_label = F.substring_index("item", ".", 1)
        ngrams = F.array_distinct(char_ngrams(leftmost_label, (3, 4, 5)))
        repartitioned = repartition_by_entry_count(
            items, items.count() * _SYLLABLES_PER_NAME, "item"
        )
        return repartitioned.select("item", F.explode(ngrams).alias("token"))
