"""Standalone queries that each run one delivery step over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsferry.operators import codes, events, names, origins, routing
from dnsferry.operators.feeds import TEXT_FEED, TYPED_FEED, Feed
from dnsferry.session import run_concurrently
from dnsferry.sources import directory
from dnsferry.sources.landing import LandingZone
from dnsferry.sources.logs import read_log_lines, read_parquet_logs, split_log_lines
from dnsferry.sources.tables import Tables


def collapse_repeated_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logs to one row per distinct lookup, with its latest time and count."""
    return events.aggregate_lookups(Tables(spark, data_dir)["dns_logs"])


def subscribed_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load identities from CSV files for the organisations listed in the tenant map."""
    return routing.join_tenant_map(*_read_directory_csv(LandingZone(spark, data_dir)))


def enrich_parquet_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet logs as aggregated events joined to their identities, before any cleaning."""
    landing = LandingZone(spark, data_dir)
    return _build_enriched_events(
        landing, read_parquet_logs(spark, landing.tables.path("dns_logs")), TYPED_FEED
    )


def enrich_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text logs as aggregated events joined to their identities, without decoding timestamps or masks."""
    landing = LandingZone(spark, data_dir)
    return _build_enriched_events(
        landing, split_log_lines(read_log_lines(spark, landing.text_logs())), TEXT_FEED
    )


def tenant_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each organisation to its key and to the tenant and device that receive its logs."""
    landing = LandingZone(spark, data_dir)
    return routing.resolve_org_routes(
        landing.tables["identities"],
        directory.read_tenant_map(spark, landing.tenant_map()),
    )


def origin_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each origin's routes, showing fan-out to multiple tenants and duplicate deliveries."""
    tables = Tables(spark, data_dir)
    return routing.with_tenant_count(
        routing.map_origins_to_devices(tables["identities"], tables["org_tenants"])
    )


def clean_domain_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw name to its delivered domain, and to the host and base domain used in reports."""
    return names.build_name_dictionary(Tables(spark, data_dir)["dns_logs"])


def blocked_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how handling and categories map to the blocked flag, with traffic counts for each combination."""
    return codes.build_verdict_dictionary(Tables(spark, data_dir)["dns_logs"])


def decode_category_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the hex category masks in the text logs."""
    return codes.build_mask_dictionary(
        split_log_lines(Tables(spark, data_dir)["dns_log_lines"])
    )


def most_granular_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's most specific origin using the default type ranking."""
    resolved = origins.resolve_origins(Tables(spark, data_dir)["origin_records"])
    return resolved.select("record_id", "status", "origin_id", "origin_type")


def most_granular_origin_custom_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's preferred origin using a caller-supplied type ranking."""
    tables = Tables(spark, data_dir)
    resolved = origins.resolve_origins_by_table(
        tables["origin_records"], tables["origin_ranks"], tables.workspace
    )
    return resolved.select(
        "record_id", "status", "origin_id", "origin_type", "granularity"
    )


def _read_directory_csv(landing: LandingZone) -> list[DataFrame]:
    spark = landing.spark
    return run_concurrently(
        spark,
        lambda: directory.read_identities(spark, landing.identities(), multiline=True),
        lambda: directory.read_tenant_map(spark, landing.tenant_map()),
    )


def _build_enriched_events(
    landing: LandingZone, lookups: DataFrame, feed: Feed
) -> DataFrame:
    recipients = landing.workspace.save(
        routing.recipients(*_read_directory_csv(landing)), "recipients"
    )
    return events.enrich(events.aggregate_lookups(lookups, feed), recipients).select(
        *feed.enriched_columns
    )
