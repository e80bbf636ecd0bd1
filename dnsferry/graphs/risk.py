"""Risk propagation from flagged domains over the bipartite origin-domain graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.verdicts import is_threat
from dnsferry.operators.names import with_hosts
from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace


def propagate_risk(
    logs: DataFrame,
    workspace: Workspace,
    num_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score each domain from 0 to 1 by propagating risk from flagged domains through shared origins.

    Flagged domains have a fixed risk of 1. Each iteration sets an origin's exposure to the mean risk of its domains,
    then sets each unflagged domain's risk to `damping` times the mean exposure of its origins.
    """
    lookups = with_hosts(logs.filter(F.col("origin_id").isNotNull()))
    visits = lookups.groupBy("base_domain", "origin_id").agg(
        F.bool_or(is_threat(F.col("handling"))).alias("threat")
    )
    visits = workspace.save(visits, "visits")

    def compute_domain_risks(scored_visits: DataFrame) -> DataFrame:
        is_flagged = F.bool_or("threat")
        risk = F.when(is_flagged, 1.0).otherwise(damping * F.avg("exposure"))
        agg_exprs = [
            is_flagged.alias("flagged"),
            F.count("*").alias("origins"),
            risk.alias("risk"),
        ]
        return workspace.save(
            scored_visits.groupBy("base_domain").agg(*agg_exprs), "risks"
        )

    risks = compute_domain_risks(visits.withColumn("exposure", F.lit(0.0)))
    for _ in range(num_iterations):
        exposures = (
            visits.join(risks, "base_domain")
            .groupBy("origin_id")
            .agg(F.avg("risk").alias("exposure"))
        )
        risks = compute_domain_risks(skew_join(visits, exposures, "origin_id"))
    return risks
