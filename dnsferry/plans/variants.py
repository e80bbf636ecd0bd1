"""Delivery job variants that preprocess lookups or combine multiple feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.ids import origin_number
from dnsferry.operators import events
from dnsferry.operators.feeds import parse_log_lines
from dnsferry.operators.origins import resolve_origins
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.sources.logs import LOOKUP_COLUMNS, read_log_lines
from dnsferry.storage.runs import Run

# Categories of rejected input written by these runs.
UNRESOLVED_RECORDS = "unresolved_records"
BAD_LINES = "bad_lines"
UNMATCHED_LOOKUPS = "unmatched_lookups"


def deliver_by_granular_origin(job: DeliveryJob) -> Run:
    """Deliver Parquet records with multiple `origins`, attributing each to its most specific origin.

    Events then identify the device or user rather than the network. Records with an unresolvable or
    non-numeric origin are rejected with their status, with no fallback to a coarser origin.
    """
    run = job.begin("granular")
    if job.is_done(run):
        return run
    recipients = job.recipients()
    records = resolve_origins(job.spark.read.parquet(job.config.logs))
    numeric_id = origin_number(F.col("origin_id"))
    status = F.when(
        (F.col("status") == "ok") & numeric_id.isNull(), "bad_origin_id"
    ).otherwise(F.col("status"))
    unresolved_df = records.withColumn("status", status).filter(F.col("status") != "ok")
    lookups = records.withColumn("origin_id", numeric_id).select(*LOOKUP_COLUMNS)
    outcomes = job.outcomes(lookups, recipients)
    job.publish(
        run.claim(outcomes),
        [run],
        set_aside=(UNRESOLVED_RECORDS, run.claim(unresolved_df)),
    )
    return run


def deliver_both_feeds(job: DeliveryJob, text_logs_path: str) -> Run:
    """Deliver the union of the job's Parquet logs and the text logs, aggregating matching lookups into one event.

    Text lines are parsed before aggregation, so an invalid line is rejected without failing its group. Outcomes
    include `text_count`, the number of their lookups that came from the text feed.
    """
    run = job.begin("both-feeds", other_logs=[text_logs_path])
    if job.is_done(run):
        return run
    recipients = job.recipients()
    lines = parse_log_lines(
        read_log_lines(job.spark, text_logs_path, job.config.line_end)
    )
    text_df = lines.filter(F.col("reason").isNull()).select(
        *LOOKUP_COLUMNS, F.lit(True).alias("is_text")
    )
    parquet_df = job.parquet_logs().withColumn("is_text", F.lit(False))
    aggregated_df = events.aggregate_lookups(
        parquet_df.unionByName(text_df),
        also=[F.count_if("is_text").alias("text_count")],
    )
    outcomes = events.normalize(
        events.enrich(aggregated_df, recipients), style=job.style(), keep=["text_count"]
    )
    bad_lines = lines.filter(F.col("reason").isNotNull()).select("line", "reason")
    job.publish(run.claim(outcomes), [run], set_aside=(BAD_LINES, run.claim(bad_lines)))
    return run


def recover_unmatched(job: DeliveryJob, previous_identities_path: str) -> Run:
    """Use the job's newer identity export to deliver lookups that had no match in the previous export.

    Previously matched origins are excluded even if they have since been reassigned, to avoid duplicate delivery.
    Recovery is a separate run that leaves the original intact. Lookups that remain unmatched are written
    separately, so a later attempt can use them as its input logs.
    """
    run = job.begin("recovery", previous_identities_path)
    if job.is_done(run):
        return run
    recipients = job.recipients()
    lookups = job.lookups().filter(F.col("origin_id").isNotNull())
    dropped_df = job.save(
        _find_unmatched_lookups(lookups, job.recipients(previous_identities_path)),
        "dropped",
    )
    unmatched_df = run.claim(_find_unmatched_lookups(dropped_df, recipients))
    job.publish(
        run.claim(job.outcomes(dropped_df, recipients)),
        [run],
        set_aside=(UNMATCHED_LOOKUPS, unmatched_df),
    )
    return run


def _find_unmatched_lookups(lookups: DataFrame, recipients: DataFrame) -> DataFrame:
    return lookups.join(
        recipients.select(F.col("origin_number").alias("origin_id")),
        "origin_id",
        "left_anti",
    )
