"""The main job: process logs into gzip files per tenant device, quarantined records and metrics."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.ids import parse_org_id
from dnsferry.functions.lines import (
    MAX_LINES_PER_FILE,
    format_delivery_line,
    line_breaks,
)
from dnsferry.operators import events, metrics, routing
from dnsferry.operators.feeds import TYPED_FEED
from dnsferry.operators.skew import repartition_by_folder
from dnsferry.plans.config import Arguments, RunConfig, UsageError, utc_today
from dnsferry.session import observe_metrics, run_concurrently, tune_session
from dnsferry.sources import directory
from dnsferry.sources.logs import (
    compute_files_digest,
    read_log_lines,
    read_parquet_logs,
    split_log_lines,
)
from dnsferry.storage.deliveries import DeliveryStore, StagingArea
from dnsferry.storage.runs import Run
from dnsferry.storage.workspace import Workspace

PARTITION_COLUMNS = ("run", *routing.ROUTE_COLUMNS)

_log = logging.getLogger(__name__)


class TenantMapError(ValueError):
    """Raised when the tenant map contains an invalid org id."""


class DeliveryJob:
    """Reads the inputs specified by a `RunConfig` and publishes to its output location.

    `run` executes the main job end to end. Job variants pass their own lookups through `outcomes` and `publish`.
    When used as a context manager, the job publishes a failure metric before propagating an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: RunConfig,
        store: DeliveryStore | None = None,
        clock: Callable[[], date] = utc_today,
    ):
        self.spark = tune_session(spark)
        self.config = config
        self.store = store or DeliveryStore(spark, config.output, layout=config.layout)
        self.day = config.processing_day or clock()
        self._started = time.monotonic()
        self._workspace: Workspace | None = None

    def run(self) -> Run:
        """Deliver all logs at the input location, unless a completed run already delivered the same files."""
        run = self.begin("delivery")
        if self.is_done(run):
            return run
        recipients = self.recipients()
        self.publish(run.claim(self.outcomes(self.lookups(), recipients)), [run])
        return run

    def begin(
        self, kind: str, *other_inputs: str, other_logs: Sequence[str] = ()
    ) -> Run:
        """Return the run for this attempt, named by default from its input locations and log files.

        Any interrupted run with the same prefix is completed first, even if its logs have changed or been deleted.
        """
        run_prefix = self.config.schedule(kind, *other_inputs, *other_logs)
        self.store.resume_all(run_prefix)
        digest = compute_files_digest(self.spark, self.config.logs, *other_logs)
        run = Run(
            self.config.run_name or f"{run_prefix}{digest or 'without-logs'}",
            self.day,
            inputs=digest,
        )
        return (
            run
            if self.config.processing_day
            else replace(run, day=self.store.first_day(run))
        )

    def is_done(self, run: Run) -> bool:
        """Try to resume the run from a previous attempt and return whether it is complete."""
        if is_complete := self.store.resume(run):
            _log.warning(
                "The run %s keeps the output of its earlier attempt; the logs aren't read again",
                run.name,
            )
        return is_complete

    def lookups(self) -> DataFrame:
        """Read the configured logs using their feed's schema."""
        if self.config.feed is TYPED_FEED:
            return self.parquet_logs()
        return split_log_lines(
            read_log_lines(self.spark, self.config.logs, self.config.line_end)
        )

    def parquet_logs(self, *extra_columns: str) -> DataFrame:
        """Read the configured logs for Parquet-only jobs, raising `UsageError` for the text feed."""
        if self.config.feed is not TYPED_FEED:
            raise UsageError("this job takes Parquet logs; convert text logs first")
        return read_parquet_logs(self.spark, self.config.logs, *extra_columns)

    def recipients(self, identities_path: str | None = None) -> DataFrame:
        """Return the routed identities from `identities_path`, defaulting to the configured export.

        The result is materialised before the join with the logs. Otherwise Spark would estimate its size as the
        product of its two inputs and shuffle the logs again, even when the identities could be broadcast.
        """
        read_identities = partial(
            self._identities, identities_path or self.config.identities
        )
        return self.save(
            routing.recipients(
                *run_concurrently(self.spark, read_identities, self._tenant_map)
            ),
            "recipients",
        )

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialise an intermediate table, kept until the job's `with` block exits or the application ends."""
        self._workspace = self._workspace or Workspace(self.spark)
        return self._workspace.save(rows, name)

    def style(self) -> events.LineFormat:
        """Return the output line format. A flag file next to the tenant map replaces labels with origin ids."""
        return events.LineFormat(
            directory.has_origin_label_flag(self.spark, self.config.tenants),
            self.config.twelve_hour,
        )

    def outcomes(
        self, lookups: DataFrame, recipients: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        """Compute delivery outcomes for lookups from the configured feed, with `within` as extra grouping keys."""
        compute_outcomes = (
            events.merged_outcomes_of
            if self.config.merge_doubles
            else events.outcomes_of
        )
        return compute_outcomes(
            lookups, recipients, self.config.feed, self.style(), within=within
        )

    def publish(
        self,
        outcomes: DataFrame,
        runs: Sequence[Run],
        set_aside: tuple[str, DataFrame] | None = None,
    ) -> None:
        """Publish the lines, failures and metrics for outcomes assigned to `runs`.

        The outcomes are materialised so the logs are read and shuffled only once for all outputs. `set_aside`
        is an optional (category, rows) pair of rejected input.
        """
        outcomes, observation = observe_metrics(
            outcomes, classes=line_bucket_mask(), failures=F.count("reason")
        )
        with self.store.publishing(runs) as staging:
            keep_outcomes = self.config.keep_outcomes
            outcomes = (
                staging.save_outcomes(outcomes, runs)
                if keep_outcomes
                else self.save(outcomes, "outcomes")
            )
            observed_metrics = observation.get
            writes = [
                partial(stage_lines, staging, outcomes, observed_metrics["classes"]),
                partial(
                    _stage_failures, staging, outcomes, observed_metrics["failures"]
                ),
                lambda: self._stage_metrics(
                    staging,
                    metrics.compute_org_metrics(outcomes, within=["run", "day"]),
                ),
            ]
            if set_aside:
                writes.append(partial(staging.write_set_aside, *set_aside))
            run_concurrently(self.spark, *writes)
            duration = metrics.build_service_metric(
                self.spark, metrics.DURATION, int(time.monotonic() - self._started)
            )
            self._stage_metrics(
                staging,
                reduce(DataFrame.unionByName, (run.claim(duration) for run in runs)),
            )

    def report_failure(self) -> None:
        """Publish a run failure metric. This is best effort, as the output location may be unavailable."""
        run = Run(f"failure-{uuid4().hex}", self.day)
        try:
            with self.store.publishing([run]) as staging:
                self._stage_metrics(
                    staging,
                    run.claim(
                        metrics.build_service_metric(
                            self.spark, metrics.RUN_FAILURES, 1
                        )
                    ),
                )
        except Exception:
            _log.exception("The failure of the run could not be published")

    def __enter__(self) -> DeliveryJob:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is not None and issubclass(exc_type, Exception):
            self.report_failure()
        if self._workspace:
            self._workspace.remove()

    def _identities(self, path: str) -> DataFrame:
        excluded_orgs = (
            directory.read_exclusions(self.spark, path)
            if self.config.honour_exclusions
            else None
        )
        identities = directory.read_identities(
            self.spark, path, self.config.multiline_identities
        )
        return routing.drop_excluded_orgs(identities, excluded_orgs)

    def _tenant_map(self) -> DataFrame:
        tenant_map = directory.read_tenant_map(self.spark, self.config.tenants)
        if self.config.check_tenant_map and (
            invalid_row := tenant_map.filter(
                parse_org_id(F.col("org_id")).isNull()
            ).first()
        ):
            raise TenantMapError(
                f"line {invalid_row.line_no} of the tenant map: {invalid_row.org_id!r} is no 32-bit org id"
            )
        return tenant_map

    def _stage_metrics(self, staging: StagingArea, rows: DataFrame) -> None:
        staging.write_metrics(self.config.tags.apply(rows))


def deliver_from_arguments(spark: SparkSession, words: Iterable[str]) -> Run:
    """Run the main job from `key=value` arguments. If it fails, publish a failure metric and re-raise."""
    with DeliveryJob(spark, RunConfig.from_arguments(Arguments(words))) as job:
        return job.run()


def line_bucket_mask() -> Column:
    """Aggregate delivered outcomes into a bitmask of their power-of-two line count buckets."""
    return F.zeroifnull(
        F.bit_or(F.when(F.col("reason").isNull(), _line_count_bucket()))
    )


def stage_lines(staging: StagingArea, outcomes: DataFrame, classes: int) -> None:
    """Write delivered events to staging. `classes` is their `line_bucket_mask` value.

    Line breaks embedded in values count towards the per-file line limit. Multiline events are bucketed by line count
    and written to separate files, so they never reduce the size of files containing single-line events.
    """
    lines = outcomes.filter(F.col("reason").isNull()).withColumn(
        "line", format_delivery_line()
    )
    for bucket in (
        1 << bit for bit in range(classes.bit_length()) if classes >> bit & 1
    ):
        bucket_lines = lines.filter(_line_count_bucket() == bucket)
        staging.write_lines(
            repartition_by_folder(bucket_lines, PARTITION_COLUMNS),
            max(1, MAX_LINES_PER_FILE // bucket),
        )


def _line_count_bucket() -> Column:
    """Return an event's line count, rounded up to a power of two."""
    num_breaks = line_breaks(F.col("label")) + line_breaks(F.col("domain"))
    return (
        F.when(num_breaks == 0, 1)
        .otherwise(F.pow(2, F.length(F.bin(num_breaks))))
        .cast("bigint")
    )


def _stage_failures(staging: StagingArea, outcomes: DataFrame, count: int) -> None:
    if count:
        staging.write_failures(
            repartition_by_folder(
                events.select_failed(outcomes, before=["run", "day"]), PARTITION_COLUMNS
            )
        )
