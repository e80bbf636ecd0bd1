"""Reports for maintaining the identity export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.ids import origin_number
from dnsferry.operators.events import LineFormat
from dnsferry.operators.origins import type_rank
from dnsferry.operators.routing import ROUTE_COLUMNS
from dnsferry.operators.skew import skew_join


def compute_export_impact(
    logs: DataFrame, current: DataFrame, upcoming: DataFrame
) -> DataFrame:
    """Compute the traffic gained, lost and relabelled per device if the `upcoming` recipients replace `current`.

    A truncated or corrupt export shows up as lost traffic before it affects tenants. A lookup counts once
    per device, and as relabelled if its origin stays on that device with a different set of labels.
    """

    def select_labels(recipients: DataFrame, is_upcoming: bool) -> DataFrame:
        origin = F.col("origin_number").alias("origin_id")
        label = LineFormat().label().alias("label")
        return recipients.select(
            origin, *ROUTE_COLUMNS, label, F.lit(is_upcoming).alias("is_upcoming")
        )

    in_current = F.col("before")
    in_upcoming = F.col("after")
    origin_changes = (
        select_labels(current, False)
        .unionByName(select_labels(upcoming, True))
        .groupBy("origin_id", *ROUTE_COLUMNS, "label")
        .agg(
            F.bool_or(~F.col("is_upcoming")).alias("before"),
            F.bool_or("is_upcoming").alias("after"),
        )
        .groupBy("origin_id", *ROUTE_COLUMNS)
        .agg(
            F.bool_or(in_current).alias("before"),
            F.bool_or(in_upcoming).alias("after"),
            F.bool_or(in_current != in_upcoming).alias("differs"),
        )
    )

    def sum_lookups_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        origin_changes.join(logs.groupBy("origin_id").count(), "origin_id")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            sum_lookups_if(in_current).alias("lookups_before"),
            sum_lookups_if(in_upcoming & ~in_current).alias("lookups_gained"),
            sum_lookups_if(in_current & ~in_upcoming).alias("lookups_lost"),
            sum_lookups_if(in_current & in_upcoming & F.col("differs")).alias(
                "lookups_relabelled"
            ),
            F.count_if(in_upcoming & ~in_current).alias("origins_gained"),
            F.count_if(in_current & ~in_upcoming).alias("origins_lost"),
        )
    )


def infer_origin_orgs(records: DataFrame, identities: DataFrame) -> DataFrame:
    """Infer an organisation for origins in `records` whose lookups are dropped because they are not in the export.

    Each record votes for the organisation of its most specific origin that has exactly one, since a subnet is a
    stronger signal than a shared gateway. `votes` is the winning organisation's count and `all_votes` is the total.
    """
    unique_org = F.when(F.min("org_id") == F.max("org_id"), F.min("org_id")).alias(
        "org_id"
    )
    export_by_origin = identities.groupBy(
        origin_number(F.col("origin_id")).alias("origin_id")
    )
    entries = records.select(
        "record_id", F.posexplode("origins").alias("at", "entry")
    ).select(
        "record_id",
        "at",
        origin_number(F.col("entry.origin_id")).alias("origin_id"),
        type_rank(F.col("entry.origin_type")).alias("rank"),
    )
    valid_entries = entries.filter(F.col("origin_id").isNotNull())
    can_vote = F.col("rank").isNotNull() & F.col("org_id").isNotNull()
    votes = (
        skew_join(
            valid_entries,
            export_by_origin.agg(unique_org, F.lit(True).alias("exported")),
            "origin_id",
            "left",
        )
        .groupBy("record_id")
        .agg(
            F.min(F.when(can_vote, F.struct("rank", "at", "org_id")))["org_id"].alias(
                "org_id"
            ),
            F.collect_set(F.when(F.col("exported").isNull(), F.col("origin_id"))).alias(
                "strangers"
            ),
        )
        .filter(F.col("org_id").isNotNull())
        .withColumn("origin_id", F.explode("strangers"))
        .groupBy("origin_id", "org_id")
        .count()
    )
    return votes.groupBy("origin_id").agg(
        F.min(F.struct(-F.col("count"), "org_id"))["org_id"].alias("org_id"),
        F.max("count").alias("votes"),
        F.sum("count").alias("all_votes"),
    )
