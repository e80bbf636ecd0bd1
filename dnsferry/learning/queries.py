"""Entry points for the ML jobs. Each one trains and applies a model on a directory of tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.learning import (
    forecast,
    origin_types,
    related,
    rhythms,
    spelling,
    unusual,
)
from dnsferry.learning.tokens import is_held_out
from dnsferry.plans.backfill import delivery_days
from dnsferry.session import run_concurrently
from dnsferry.sources.tables import Tables


def learn_threat_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a malicious domain name classifier on the first three days' domains and score those first seen later."""
    tables = Tables(spark, data_dir)
    workspace = tables.workspace
    domains = workspace.save(
        spelling.label_threat_domains(tables["dns_logs"]), "domains"
    )
    model = spelling.ThreatNameModel(spark, workspace.path("model"))
    model.fit(domains.filter(~F.col("is_new")))
    return model.score(domains.filter("is_new").drop("is_new"))


def learn_domain_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled domains and for a 20% holdout set used to measure accuracy."""
    tables = Tables(spark, data_dir)
    workspace = tables.workspace
    domains = workspace.save(
        spelling.label_domain_categories(tables["dns_logs"]), "domains"
    )
    is_training_row = F.col("known_category").isNotNull() & ~is_held_out(
        F.col("base_domain")
    )
    model = spelling.CategoryModel(spark, workspace.path("model"))
    model.fit(domains.filter(is_training_row))
    return model.predict(domains.filter(~is_training_row))


def learn_origin_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for unlabelled origins and for a 20% holdout set used to measure accuracy."""
    tables = Tables(spark, data_dir)
    workspace = tables.workspace
    origins, features = run_concurrently(
        spark,
        partial(
            workspace.save,
            origin_types.label_origin_types(tables["dns_logs"], tables["identities"]),
            "origins",
        ),
        partial(
            workspace.save,
            origin_types.extract_origin_features(tables["dns_logs"]),
            "habits",
        ),
    )
    is_training_row = F.col("known_type").isNotNull() & ~is_held_out(F.col("origin_id"))
    model = origin_types.OriginTypeModel(spark, workspace.path("model"))
    model.fit(origins.filter(is_training_row), features)
    return model.predict(origins.filter(~is_training_row), features)


def cluster_origin_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group origins into four clusters by daily activity profile and save the centroids."""
    tables = Tables(spark, data_dir)
    workspace = tables.workspace
    profiles = rhythms.build_daily_profiles(tables["dns_logs"])
    return rhythms.cluster_daily_profiles(profiles, workspace.path("means"), workspace)


def forecast_tenant_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tenant's hourly volume for the last day from earlier days, and return it with the actuals."""
    tables = Tables(spark, data_dir)
    logs = tables["dns_logs"]
    save_volume = partial(
        tables.workspace.save,
        forecast.compute_hourly_volume(logs, tables.origin_tenants()),
        "volume",
    )
    volume, days = run_concurrently(spark, save_volume, partial(delivery_days, logs))
    return forecast.forecast_day(volume, days, max(days, default=date.today()))


def score_unusual_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's origins by deviation from their own history and from peers in their organisation."""
    tables = Tables(spark, data_dir)
    return unusual.score_origin_anomalies(
        unusual.aggregate_daily_signals(tables["dns_logs"]),
        tables["identities"],
        tables.workspace,
    )


def learn_related_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each domain, return up to five domains that co-occur with it far more often than expected by chance."""
    tables = Tables(spark, data_dir)
    return related.find_related_domains(
        related.sittings(tables["dns_logs"]), tables.workspace
    )
