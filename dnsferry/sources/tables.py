"""Schemas and readers for the directory of Parquet tables that every query function takes as input."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dnsferry.operators import routing
from dnsferry.session import tune_session
from dnsferry.sources.logs import LOG_SCHEMA
from dnsferry.storage.workspace import Workspace

_IDENTITY_SCHEMA = (
    "org_id string, origin_id string, label string, origin_type_id string"
)
_TENANT_SCHEMA = "line_no bigint, org_id string, tenant_id string, device_id string"

TABLE_SCHEMAS = {
    "dns_logs": LOG_SCHEMA,
    "dns_log_lines": "line string, batch_hour timestamp",
    "origin_records": (
        "record_id bigint, ts timestamp, handling string, categories array<int>, qname string, "
        "origins array<struct<origin_id: string, origin_type: int>>"
    ),
    "identities": _IDENTITY_SCHEMA,
    "identities_next": _IDENTITY_SCHEMA,
    "org_tenants": _TENANT_SCHEMA,
    "org_tenants_next": _TENANT_SCHEMA,
    "excluded_orgs": "org_id string",
    "origin_ranks": "origin_type int, granularity int",
}


class Tables:
    """Gives `tables["dns_logs"]` for `FOLDER/dns_logs.parquet`, which may be a file or a folder of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = tune_session(spark)
        self._folder = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace for data derived from these tables."""
        return Workspace(self.spark)

    def recipients(self) -> DataFrame:
        """Materialise `routing.recipients` so Spark uses its actual size to plan joins with the logs."""
        return self.workspace.save(
            routing.recipients(self["identities"], self["org_tenants"]), "recipients"
        )

    def origin_tenants(self) -> DataFrame:
        """Materialise `routing.origin_tenants` so Spark uses its actual size to plan joins with the logs."""
        return self.workspace.save(
            routing.origin_tenants(self["identities"], self["org_tenants"]),
            "origin_tenants",
        )
