"""Entry points that run each streaming job against a directory of input tables.

A table's deliveries are ingested into an inbox over `waves` rounds. After each round the stream starts, processes
the pending data and stops, so every result exercises recovery from a checkpoint.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dnsferry.operators.routing import map_origins_to_devices
from dnsferry.plans.config import PARQUET, RunConfig
from dnsferry.sources.landing import LandingZone
from dnsferry.streaming.base import InboxStream
from dnsferry.streaming.bypass import BypassStream
from dnsferry.streaming.delivery import DeliveryStream
from dnsferry.streaming.first_seen import DeduplicationStream, NewDomainStream
from dnsferry.streaming.silences import DeviceInactivityStream
from dnsferry.streaming.totals import OrgTotalsStream
from dnsferry.streaming.windows import BurstStream, SessionStream

DEFAULT_INGEST_ROUNDS = 2


def stream_normalize_parquet_logs(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Normalise and deliver each hourly batch of Parquet logs as it arrives."""
    landing = LandingZone(spark, data_dir)
    return _run_stream(_create_delivery_stream(landing, PARQUET), landing, waves).drop(
        "export_name"
    )


def stream_normalize_text_logs(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Normalise and deliver each hourly batch of text logs as it arrives."""
    landing = LandingZone(spark, data_dir)
    return _run_stream(
        _create_delivery_stream(landing, "text"), landing, waves, "dns_log_lines"
    ).drop("export_name")


def stream_refresh_identities(
    spark: SparkSession,
    data_dir: str,
    waves: int = DEFAULT_INGEST_ROUNDS,
    switch_after: timedelta = timedelta(hours=96),
) -> DataFrame:
    """Deliver logs, switching to the next identity export at the first delivery hour plus `switch_after`."""
    landing = LandingZone(spark, data_dir)
    stream = _create_delivery_stream(landing, PARQUET)
    switched = False
    for batch_hours in landing.arrivals("dns_logs", waves):
        if not switched and batch_hours[-1] >= batch_hours[0] + switch_after:
            stream.switch_export(
                "next",
                landing.identities("identities_next"),
                batch_hours[0] + switch_after,
            )
            switched = True
        stream.catch_up()
    return stream.results()


def stream_org_metrics(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Maintain running daily totals of processed and failed events for each organisation."""
    landing = LandingZone(spark, data_dir)
    recipients = landing.tables.recipients()
    stream = OrgTotalsStream(
        spark, landing.inbox, _home(landing), recipients, landing.workspace.discard
    )
    return _run_stream(stream, landing, waves)


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Deduplicate redelivered lookups so they don't inflate event counts."""
    landing = LandingZone(spark, data_dir)
    return _run_stream(
        DeduplicationStream(spark, landing.inbox, _home(landing)), landing, waves
    )


def stream_new_domains(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Notify each tenant once when a base domain first appears in its logs."""
    landing = LandingZone(spark, data_dir)
    tenants = landing.tables.origin_tenants()
    return _run_stream(
        NewDomainStream(spark, landing.inbox, _home(landing), tenants), landing, waves
    )


def stream_nxdomain_bursts(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Alert when an origin queries ten or more nonexistent hosts (NXDOMAIN) within ten minutes."""
    landing = LandingZone(spark, data_dir)
    return _run_stream(
        BurstStream(spark, landing.inbox, _home(landing)), landing, waves
    )


def stream_origin_sessions(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Sessionise each origin's lookups, updating the sessions as late rows arrive."""
    landing = LandingZone(spark, data_dir)
    return _run_stream(
        SessionStream(spark, landing.inbox, _home(landing)), landing, waves
    )


def stream_block_bypass(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Alert when an origin's lookup of a domain is allowed minutes after a block, which suggests a policy gap."""
    landing = LandingZone(spark, data_dir)
    stream = BypassStream(
        spark, landing.inbox, _home(landing), discard=landing.workspace.discard
    )
    return _run_stream(stream, landing, waves)


def stream_silent_devices(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_INGEST_ROUNDS
) -> DataFrame:
    """Alert when a device has had no lookups for over six hours, and clear the alert when they resume."""
    landing = LandingZone(spark, data_dir)
    tables = landing.tables
    workspace = landing.workspace
    devices = workspace.save(
        map_origins_to_devices(tables["identities"], tables["org_tenants"]), "devices"
    )
    stream = DeviceInactivityStream(
        spark, landing.inbox, _home(landing), devices, discard=workspace.discard
    )
    return _run_stream(stream, landing, waves)


def _home(landing: LandingZone) -> str:
    return landing.workspace.path("stream")


def _create_delivery_stream(landing: LandingZone, log_format: str) -> DeliveryStream:
    identities_path, tenants_path = landing.files("identities", "org_tenants")
    output_path = landing.workspace.path("output")
    config = RunConfig(
        landing.inbox,
        identities_path,
        tenants_path,
        output_path,
        log_format,
        keep_outcomes=True,
    )
    config = replace(config, multiline_identities=True)
    return DeliveryStream(landing.spark, config, _home(landing))


def _run_stream(
    stream: InboxStream, landing: LandingZone, waves: int, table_name: str = "dns_logs"
) -> DataFrame:
    for _ in landing.arrivals(table_name, waves):
        stream.catch_up()
    return stream.results()
