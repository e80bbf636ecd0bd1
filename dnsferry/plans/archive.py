"""An archive of enriched events that supports purging by organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.storage.files import DiscardCallback, Folder
from dnsferry.storage.workspace import Workspace

_SCHEMA = (
    "ts timestamp, handling string, categories array<int>, qname string, org_id string, origin_type_id string, "
    "origin_id string, label string, qname_count bigint, org string"
)


class EventArchive:
    """A Parquet table partitioned by organisation, so purging one never rewrites another's files.

    The partition key is a hash of the org id, because the id is free text and may not be a valid or unique
    directory name.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def append(self, enriched_df: DataFrame) -> None:
        """Append enriched events from the Parquet feed, rebalancing large organisations across tasks."""
        rebalanced_df = enriched_df.withColumn("org", F.sha2("org_id", 256)).hint(
            "rebalance", "org"
        )
        rebalanced_df.write.mode("append").partitionBy("org").parquet(self._folder.root)

    def read(self) -> DataFrame:
        """Read the archived events, including the `org` partition column."""
        return self._folder.spark.read.schema(_SCHEMA).parquet(self._folder.root)

    def purge(
        self, excluded_orgs: DataFrame, discard: DiscardCallback, workspace: Workspace
    ) -> DataFrame:
        """Delete the excluded organisations' partitions via `discard` and return counts for every organisation.

        `rows_after` is computed by re-reading the archive, so it also reveals failed deletions.
        Purging is idempotent.
        """
        exclusion_flags = excluded_orgs.select(
            "org_id", F.lit(True).alias("excluded")
        ).distinct()
        org_totals = (
            self.read()
            .groupBy("org", "org_id")
            .agg(
                F.count("*").alias("rows_before"), F.sum("qname_count").alias("lookups")
            )
        )
        before_df = workspace.save(
            org_totals.join(exclusion_flags, "org_id", "left").fillna(
                {"excluded": False}
            ),
            "before",
        )
        discard(
            [
                self._folder.path(f"org={row.org}")
                for row in before_df.filter("excluded").select("org").collect()
            ]
        )

        after_df = self.read().groupBy("org_id").agg(F.count("*").alias("rows_after"))
        return before_df.join(after_df, "org_id", "left").select(
            "org_id",
            "excluded",
            "rows_before",
            F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
            F.when(F.col("excluded"), F.col("lookups"))
            .otherwise(0)
            .alias("lookups_removed"),
        )
