"""Queries that run a maintenance job on a directory of tables and return results from its stored output."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.lines import has_line_break
from dnsferry.functions.times import is_on_days
from dnsferry.operators import events, readback, routing
from dnsferry.operators.feeds import TYPED_FEED
from dnsferry.plans.archive import EventArchive
from dnsferry.plans.audit import audit, read_delivered_records
from dnsferry.plans.backfill import deliver_days, delivery_days
from dnsferry.plans.compaction import compact
from dnsferry.plans.conversion import convert_lines, read_converted
from dnsferry.plans.from_tables import FIXED_DAY, job_over
from dnsferry.plans.merges import IdentityTable, LookupTotals
from dnsferry.plans.replay import replay_quarantine
from dnsferry.session import run_concurrently
from dnsferry.sources import inbox
from dnsferry.sources.directory import read_identities
from dnsferry.sources.landing import LandingZone
from dnsferry.sources.tables import Tables
from dnsferry.storage.runs import Run


def convert_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the text feed to a typed archive, quarantining invalid lines, and return the archive."""
    landing = LandingZone(spark, data_dir)
    archive_path = landing.workspace.path("archive")
    lines = inbox.read_lines(spark, landing.deliveries("dns_log_lines"))
    convert_lines(lines, archive_path, landing.workspace.path("bad_lines"))
    return read_converted(spark, archive_path).drop("delivery_day")


def upsert_lookup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lookup totals one day at a time. The last day is submitted twice; the repeat is a no-op."""
    tables = Tables(spark, data_dir)
    logs = tables["dns_logs"]
    totals = LookupTotals(
        spark, tables.workspace.path("totals"), tables.workspace.discard
    )
    days = delivery_days(logs)
    for day in [*days, *days[-1:]]:
        totals.merge(day, logs.filter(is_on_days(F.col("batch_hour"), [day])))
    return totals.read()


def merge_identity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first identity export, merge the next, and return each identity with its change type."""
    landing = LandingZone(spark, data_dir)
    table = IdentityTable(
        spark, landing.workspace.path("identities"), landing.workspace.discard
    )
    for export_path in landing.files("identities", "identities_next"):
        table.merge(read_identities(spark, export_path, multiline=True))
    return table.read()


def replay_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the Parquet feed, replay its quarantine, and return repaired events with their original failure reason."""
    job = job_over(LandingZone(spark, data_dir), keep_outcomes=True)
    job.run()
    replay_run = replay_quarantine(job)
    outcomes = job.store.outcomes(
        "failed_for string", runs=[replay_run.name] if replay_run else []
    )
    return events.select_delivered(outcomes, after=["failed_for"]).withColumnRenamed(
        "failed_for", "reason"
    )


def purge_excluded_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the enriched events, purge the excluded organisations, and return counts per organisation."""
    tables = Tables(spark, data_dir)
    workspace = tables.workspace
    recipients = tables.recipients()
    archive = EventArchive(spark, workspace.path("archive"))
    archive.append(
        events.enrich(events.aggregate_lookups(tables["dns_logs"]), recipients).select(
            *TYPED_FEED.enriched_columns
        )
    )
    return archive.purge(tables["excluded_orgs"], workspace.discard, workspace)


def compact_delivery_folders(
    spark: SparkSession, data_dir: str, processing_day: date = FIXED_DAY
) -> DataFrame:
    """Deliver each day's logs as a separate run to the same folders, compact them, and return a folder manifest."""
    landing = LandingZone(spark, data_dir)
    job, days = run_concurrently(
        spark,
        partial(job_over, landing),
        partial(delivery_days, landing.tables["dns_logs"]),
    )
    if days:
        deliver_days(job, {day: Run(f"logs-of-{day}", processing_day) for day in days})
    compact(job.store, processing_day)
    return readback.folder_manifest(job.store.lines()).select(
        *routing.ROUTE_COLUMNS, "line_count", "checksum", "file_count"
    )


def audit_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the Parquet feed, then reconcile each folder's files with the run's published metrics."""
    job = job_over(LandingZone(spark, data_dir))
    return audit(job.store, job.run().day)


def load_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver single-line events, load the gzip files as a typed table, and return totals per label."""
    landing = LandingZone(spark, data_dir)
    job = job_over(landing)
    run = job.begin("delivery")
    outcomes = events.outcomes_of(job.lookups(), job.recipients())
    job.publish(
        run.claim(outcomes.filter(~has_line_break(F.concat("label", "domain")))), [run]
    )
    return readback.label_totals(
        landing.workspace.save(read_delivered_records(job.store), "events")
    )
