"""Repair and reprocess quarantined events from the Parquet feed."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.ids import origin_number
from dnsferry.operators import events
from dnsferry.operators.feeds import TEXT_FEED, TYPED_FEED
from dnsferry.operators.routing import ROUTE_COLUMNS
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.storage.layouts import QUARANTINE
from dnsferry.storage.runs import Run

_REPAIRABLE_REASONS = ("no_time", "no_categories")


def replay_quarantine(job: DeliveryJob) -> Run | None:
    """Repair and deliver quarantined events. Return None if none are repairable.

    A missing timestamp is filled with the event's latest batch hour, if found in the job's logs. Missing
    categories default to an empty array. All other events remain in quarantine unchanged.

    The replay run delivers the repaired events and replaces the source quarantines with the remaining events
    in one atomic step. No event is ever both delivered and quarantined, and replaying is idempotent.
    Outcomes include `failed_for`, the original failure reason.
    """
    job.store.require_discard()
    _, run_name = job.store.series("replay")
    source_runs = job.store.live_runs(QUARANTINE)
    failures = job.store.failures(source_runs)
    is_repair_candidate = (
        F.col("reason").isin(*_REPAIRABLE_REASONS) & F.col("qname").isNotNull()
    )
    if failures.filter(is_repair_candidate).isEmpty():
        return None
    failures = job.save(
        _with_arrival_times(failures, job.parquet_logs("batch_hour")), "failures"
    )
    is_repairable = is_repair_candidate & F.coalesce("ts", "arrival").isNotNull()
    if failures.filter(is_repairable).isEmpty():
        return None

    repair_exprs = {
        "ts": F.coalesce("ts", "arrival"),
        "categories": F.coalesce("categories", F.array()),
    }
    repaired_df = (
        failures.filter(is_repairable)
        .withColumns(repair_exprs)
        .withColumnRenamed("reason", "failed_for")
    )
    raw_struct = F.struct(
        *dict.fromkeys([*TYPED_FEED.enriched_columns, *TEXT_FEED.enriched_columns])
    )
    remaining_df = failures.filter(~is_repairable).select(
        "org_key", *ROUTE_COLUMNS, "reason", raw_struct.alias("raw")
    )
    outcomes = events.normalize(repaired_df, style=job.style(), keep=["failed_for"])
    run = Run(run_name, job.day, {QUARANTINE: source_runs})
    job.publish(
        run.claim(outcomes.unionByName(remaining_df, allowMissingColumns=True)), [run]
    )
    return run


def _with_arrival_times(failures: DataFrame, logs: DataFrame) -> DataFrame:
    """Add `arrival`, the latest batch hour of each event without a timestamp, or null if it is not in `logs`.

    An event's timestamp is null only if it is null in all of its lookups, so only those lookups are read.
    """
    null_ts_logs = logs.filter(F.col("ts").isNull())
    arrival_times = (
        null_ts_logs.groupBy(*TYPED_FEED.group_columns)
        .agg(F.max("batch_hour").alias("arrival"))
        .alias("seen")
    )
    join_keys = {name: F.col(f"failed.{name}") for name in TYPED_FEED.group_columns}
    join_keys["origin_id"] = origin_number(join_keys["origin_id"])
    join_condition = reduce(
        and_, (key.eqNullSafe(F.col(f"seen.{name}")) for name, key in join_keys.items())
    )
    return (
        failures.alias("failed")
        .join(arrival_times, join_condition, "left")
        .select("failed.*", "arrival")
    )
