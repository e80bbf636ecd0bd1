"""Entry points for the graph jobs. Each one runs on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsferry.graphs import campaigns, origins, risk, similarity
from dnsferry.sources.tables import Tables


def linked_origin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices, users and networks that are linked by shared records, directly or transitively."""
    tables = Tables(spark, data_dir)
    return origins.group_linked_origins(tables["origin_records"], tables.workspace)


def origin_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the device, subnet and network hierarchy used to roll up findings."""
    tables = Tables(spark, data_dir)
    return origins.build_hierarchy(tables["origin_records"], tables.workspace)


def threats_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up threat lookups along the inferred hierarchy to distinguish subnet outbreaks from isolated infections."""
    tables = Tables(spark, data_dir)
    return origins.roll_up_threats(tables["origin_records"], tables.workspace)


def threat_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group malicious domains into campaigns based on shared victims."""
    tables = Tables(spark, data_dir)
    return campaigns.detect_campaigns(tables["dns_logs"], tables.workspace)


def campaign_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's spread and first affected origin per tenant."""
    tables = Tables(spark, data_dir)
    logs = tables["dns_logs"]
    return campaigns.compute_campaign_spread(
        logs,
        campaigns.detect_campaigns(logs, tables.workspace),
        tables.origin_tenants(),
    )


def domain_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unflagged domains by propagating risk from flagged domains through shared origins."""
    tables = Tables(spark, data_dir)
    return risk.propagate_risk(tables["dns_logs"], tables.workspace)


def approx_similar_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of origins that query similar sets of hosts."""
    tables = Tables(spark, data_dir)
    return similarity.find_similar_origins(tables["dns_logs"], tables.workspace)
