"""Backfill historical deliveries from Parquet logs, with one run per delivery day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.times import is_on_days, utc_day
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.storage.layouts import DELIVERIES, METRICS, OUTCOMES, QUARANTINE
from dnsferry.storage.runs import Run


def delivery_days(logs: DataFrame) -> list[date]:
    """Return the distinct UTC delivery dates in the logs, in ascending order."""
    return sorted(
        row.day
        for row in logs.select(utc_day(F.col("batch_hour")).alias("day"))
        .distinct()
        .collect()
    )


def backfill(
    job: DeliveryJob,
    days: Sequence[date],
    *,
    again: bool = False,
    days_per_pass: int = 7,
) -> list[date]:
    """Deliver each of `days` to its own day partition and return the days that were processed.

    Completed days are skipped, so restarting an interrupted backfill resumes it. With `again`, they are
    reprocessed and their previous output is replaced. Each scan of the logs covers a batch of up to
    `days_per_pass` days, so an interruption loses at most one batch of work.
    """
    if again:
        job.store.require_discard()
    pending_runs = {}
    for day in days:
        previous_runs, run_name = job.store.series(f"backfill-{day}")
        if not previous_runs:
            pending_runs[day] = Run(run_name, day)
        elif again:
            pending_runs[day] = Run(
                run_name,
                day,
                dict.fromkeys(
                    (DELIVERIES, QUARANTINE, OUTCOMES, METRICS), previous_runs[-1:]
                ),
            )
    queue = list(pending_runs.items())
    for start in range(0, len(queue), days_per_pass):
        deliver_days(job, dict(queue[start : start + days_per_pass]))
    return list(pending_runs)


def deliver_days(job: DeliveryJob, runs: Mapping[date, Run]) -> None:
    """Publish each delivery day under its run in a single pass. Events are never aggregated across days."""
    recipients = job.recipients()
    logs = job.parquet_logs("batch_hour")
    run_by_day = F.map_from_arrays(
        F.lit(list(runs)),
        F.array(
            *(
                F.struct(F.lit(run.name).alias("run"), F.lit(run.day).alias("day"))
                for run in runs.values()
            )
        ),
    )
    batch_hour = F.col("batch_hour")
    lookups = logs.filter(is_on_days(batch_hour, list(runs))).withColumn(
        "delivery_day", utc_day(batch_hour)
    )
    outcomes = job.outcomes(lookups, recipients, within=["delivery_day"])
    assigned_run = run_by_day[F.col("delivery_day")]
    job.publish(
        outcomes.withColumns({"run": assigned_run["run"], "day": assigned_run["day"]}),
        list(runs.values()),
    )
