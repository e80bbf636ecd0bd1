"""Output storage for the delivery jobs. The following datasets are stored using one of the `layouts`:

    deliveries   events, one per line, as gzip text partitioned by tenant, device and day
    quarantine   failed events and their reasons, as gzip JSON under the tenant name with a _failed suffix
    metrics      per-run metrics, as Parquet
    set_aside    rejected input rows that produced no event, as Parquet
    outcomes     an optional typed Parquet copy of all events

Tenants consume files as they appear, so each file must be published exactly once. A run therefore writes all of
its output to its own staging directory, commits it by writing a manifest, and only then publishes the files. A run
interrupted before the commit delivers nothing; one interrupted after it resumes by publishing the remaining files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.lines import MAX_LINES_PER_FILE
from dnsferry.operators.routing import matches_routes
from dnsferry.operators.skew import FOLDER_WRITE_SETTINGS
from dnsferry.session import borrowed, create_empty_dataframe
from dnsferry.storage.files import DiscardCallback, Folder, OwnedFolder
from dnsferry.storage.layouts import (
    DELIVERIES,
    FAILED_SUFFIX,
    LAYOUTS,
    DATASET_PARTITION_COLUMNS,
    METRICS,
    OUTCOMES,
    QUARANTINE,
    ROUTE_PARTITION_COLUMNS,
    REJECTED,
    STAGING,
    Layout,
    ScanSpec,
    parse_run_name,
)
from dnsferry.storage.runs import Run, RunLedger

_MANIFEST_FILE = "sealed.json"
_LAYOUT = "_layout"
# On a mounted file system, Hadoop would otherwise write a hidden checksum file next to each delivered file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_RAW_FIELDS = (
    "ts timestamp, stamp string, handling string, categories array<int>, mask string, qname string, "
    "org_id string, origin_type_id string, origin_id string, label string, qname_count bigint"
)
_QUARANTINE_SCHEMA = f"org_key int, reason string, {_RAW_FIELDS}"
_OUTCOME_SCHEMA = (
    "org_key int, tenant_id string, device_id string, reason string, event_time string, label string, "
    f"event_count bigint, domain string, blocked int, raw struct<{_RAW_FIELDS}>"
)
_METRICS_SCHEMA = (
    "org_key int, metric_name string, metric_value double, tenant_id string, device_id string, "
    "cluster_name string, service_name string, source_name string"
)


class RunConflictError(RuntimeError):
    """Raised when publishing a run would deliver duplicate rows, or skipping it would leave rows undelivered."""


class StagingArea(OwnedFolder):
    """Staging directory for unpublished run output. Every input DataFrame must have `run` and `day` columns."""

    def save_outcomes(self, outcomes_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
        """Stage the typed copy of all events and return a DataFrame backed by the staged files."""
        path = self._path_of(OUTCOMES)
        if len(runs) == 1:
            # Avoid partitionBy, which would sort all rows even though they belong to a single partition.
            outcomes_df.drop("run", "day").write.parquet(
                f"{path}/run={runs[0].name}/day={runs[0].day}"
            )
        else:
            outcomes_df.write.partitionBy("run", "day").parquet(path)
        return self.spark.read.schema(outcomes_df.schema).parquet(path)

    def write_lines(
        self, lines_df: DataFrame, records_per_file: int, order: Sequence[str] = ()
    ) -> None:
        """Append (tenant_id, device_id, line) rows. Each partition writes its own files, sorted by `order`."""
        partition_columns = ["run", "day", *ROUTE_PARTITION_COLUMNS]
        routed_df = lines_df.select("*", *self._route(F.col("tenant_id")))
        df = (
            routed_df.sortWithinPartitions(*partition_columns, *order)
            if order
            else routed_df
        ).select(*partition_columns, "line")
        self._writer(df, DELIVERIES, records_per_file).text(
            self._path_of(DELIVERIES), compression="gzip"
        )

    def write_failures(self, failures_df: DataFrame) -> None:
        """Append failed events (tenant_id, device_id, reason and the raw columns) to the quarantine dataset."""
        route_columns = self._route(F.concat("tenant_id", F.lit(FAILED_SUFFIX)))
        df = failures_df.select("*", *route_columns).drop("tenant_id", "device_id")
        writer = self._writer(df, QUARANTINE).options(**_JSON_OPTIONS)
        writer.json(self._path_of(QUARANTINE), compression="gzip")

    def write_set_aside(self, kind: str, rejected_df: DataFrame) -> None:
        """Append rejected input rows under the given `kind`."""
        rejected_df = rejected_df.withColumn("kind", F.lit(kind)).hint("rebalance")
        self._writer(rejected_df, REJECTED).parquet(self._path_of(REJECTED))

    def write_metrics(self, metrics_df: DataFrame) -> None:
        self._writer(metrics_df, METRICS).parquet(self._path_of(METRICS))

    def datasets(self) -> list[str]:
        return [name.removeprefix("dataset=") for name in self.glob("dataset=*")]

    def _path_of(self, dataset: str) -> str:
        return self.path(f"dataset={dataset}")

    @staticmethod
    def _route(tenant: Column) -> list[Column]:
        return [tenant.alias("tenant"), F.col("device_id").alias("device")]

    @staticmethod
    def _writer(
        df: DataFrame, dataset: str, records_per_file: int = MAX_LINES_PER_FILE
    ) -> DataFrameWriter:
        writer = df.write.mode("append").partitionBy(
            "run", "day", *DATASET_PARTITION_COLUMNS[dataset]
        )
        return writer.options(
            maxRecordsPerFile=records_per_file, **_NO_CHECKSUM_OPTIONS
        )


class DeliveryStore:
    """Publishes runs and reads the output of finished runs.

    Files superseded by a later run are immediately hidden from readers and passed to `discard`. The first run sets
    the location's `layout` ('keyed' by default), so later runs and readers can omit it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        discard: DiscardCallback | None = None,
        layout: str | None = None,
    ):
        if layout and layout not in LAYOUTS:
            raise ValueError(
                f"the layout must be one of {', '.join(LAYOUTS)}, not {layout!r}"
            )
        self.spark = spark
        self._folder = Folder(spark, location)
        self._runs = RunLedger(self._folder)
        self._discard = discard
        self._wanted_layout = layout

    def is_finished(self, run_name: str) -> bool:
        return run_name in self._runs

    def finished_runs(self) -> list[Run]:
        return self._runs.finished()

    def live_runs(self, dataset: str, day: date | None = None) -> list[str]:
        """Return the names of finished runs not fully superseded in `dataset`, optionally filtered by `day`."""
        return [
            run.name
            for run in _filter_active_runs(self._runs.finished(day), dataset, day)
        ]

    def first_day(self, run: Run) -> date:
        """Return the date the run first started, which is preserved across restarts."""
        return self._runs.first_day(run)

    def series(self, prefix: str) -> tuple[list[str], str]:
        """Return the finished run names in the sequence `prefix-1`, `prefix-2`, ... and the next name to use."""
        self.resume_all(f"{prefix}-")
        finished_names: list[str] = []
        while self.is_finished(name := f"{prefix}-{len(finished_names) + 1}"):
            finished_names.append(name)
        self._discard_superseded(
            [self._runs[latest_name] for latest_name in finished_names[-1:]]
        )
        return finished_names, name

    def require_discard(self) -> None:
        """Require a `discard` callback. Without one, superseded files would remain and tenants would see duplicates."""
        if self._discard is None:
            raise ValueError(
                "replacing files takes a `discard` function that gets them out of the tenants' folders"
            )

    @contextmanager
    def publishing(self, runs: Sequence[Run]) -> Iterator[StagingArea]:
        """Yield a staging area for the output of `runs`, and publish it unless the block raises."""
        self._check_publishable(runs)
        self._folder.make_folder(f"{_LAYOUT}/{self._layout_name()}")
        attempt_id = f"{runs[0].name}.{uuid4().hex}"
        staging = StagingArea(
            self.spark, self._folder.path(self._layout().attempt_folder(attempt_id))
        )
        try:
            with borrowed(self.spark, FOLDER_WRITE_SETTINGS):
                yield staging
            self._check_publishable(runs)
        except BaseException:
            staging.remove()
            raise
        runs = [
            replace(run, attempt=attempt_id, datasets=staging.datasets())
            for run in runs
        ]
        manifest_dir = OwnedFolder(
            self.spark, self._folder.path(f"{STAGING}/{attempt_id}")
        )
        manifest_dir.write_text(
            _MANIFEST_FILE, json.dumps([run.as_facts() for run in runs])
        )
        self._publish(runs)
        manifest_dir.remove()
        self._discard_superseded(runs)

    def resume(self, run: Run) -> bool:
        """Complete publishing and cleanup for a run interrupted after its commit, and return whether it is finished."""
        self.resume_all(run.name, exactly=True)
        if not self.is_finished(run.name):
            return False
        finished_run = self._runs[run.name]
        self._discard_superseded([finished_run])
        if run.inputs not in (None, finished_run.inputs):
            raise RunConflictError(
                f"the run {run.name} has finished on other log files; new logs need a new name"
            )
        return True

    def resume_all(self, prefix: str, exactly: bool = False) -> None:
        """Resume publishing interrupted runs whose names start with `prefix`, or equal it if `exactly` is set."""
        for runs in self._sealed_attempts():
            if any(
                run.name == prefix if exactly else run.name.startswith(prefix)
                for run in runs
            ):
                self._publish(runs)
                self._discard_superseded(runs)

    def discard_superseded(self) -> None:
        """Pass all `superseded` paths to the `discard` callback."""
        self._discard_superseded(self.finished_runs())

    def lines(
        self,
        runs: Sequence[str] | None = None,
        day: date | None = None,
        line_end: str | None = None,
    ) -> DataFrame:
        """Read delivered text as (line, tenant_id, device_id, day, run, file) for `runs`, or for all active runs.

        If `day` is set, directories and ledger entries for other days are not scanned. Lines are split on LF, CR
        or CRLF, unless `line_end` specifies one of them.
        """
        scan = ScanSpec(
            DELIVERIES,
            "text",
            "value string",
            {"lineSep": line_end} if line_end else {},
        )
        return self._read(scan, runs, day).withColumnRenamed("value", "line")

    def failures(self, runs: Sequence[str] | None = None) -> DataFrame:
        """Read quarantined events with their directory name (`failed_tenant`) and original `tenant_id`."""
        df = self._read(
            ScanSpec(QUARANTINE, "json", _QUARANTINE_SCHEMA, _JSON_OPTIONS), runs
        )
        return df.withColumn(
            "failed_tenant", F.concat("tenant_id", F.lit(FAILED_SUFFIX))
        )

    def set_aside(
        self, kind: str, schema: str, runs: Sequence[str] | None = None
    ) -> DataFrame:
        """Read rejected input rows of the given `kind`."""
        return (
            self._read(ScanSpec(REJECTED, "parquet", schema, {}), runs)
            .filter(F.col("kind") == kind)
            .drop("kind")
        )

    def outcomes(
        self, *extra_fields: str, runs: Sequence[str] | None = None
    ) -> DataFrame:
        """Read outcomes from runs that saved them. `extra_fields` adds columns in DDL form, e.g. 'text_count bigint'."""
        return self._read(
            ScanSpec(
                OUTCOMES, "parquet", ", ".join([*extra_fields, _OUTCOME_SCHEMA]), {}
            ),
            runs,
        )

    def metrics(
        self, day: date | None = None, runs: Sequence[str] | None = None
    ) -> DataFrame:
        """Read published metrics with their run and day, optionally filtered by `day`."""
        return self._read(ScanSpec(METRICS, "parquet", _METRICS_SCHEMA, {}), runs, day)

    def superseded(self) -> list[str]:
        """Return obsolete paths still in storage: replaced files and directories left by interrupted attempts."""
        return self._superseded_by(self.finished_runs())

    def _layout_name(self) -> str:
        name = next(
            iter(self._folder.children(_LAYOUT)), self._wanted_layout or "keyed"
        )
        if self._wanted_layout not in (None, name):
            raise ValueError(
                f"{self._folder.root} has the layout {name!r}, not {self._wanted_layout!r}"
            )
        return name

    def _layout(self) -> Layout:
        return LAYOUTS[self._layout_name()](self._folder)

    def _sealed_attempts(self) -> list[list[Run]]:
        manifest_paths = self._folder.glob(f"{STAGING}/*/{_MANIFEST_FILE}")
        return [
            [
                Run.from_facts(entry)
                for entry in json.loads(self._folder.read_text(path))
            ]
            for path in manifest_paths
        ]

    def _check_publishable(self, runs: Sequence[Run]) -> None:
        """Prevent duplicates by raising if a run would be published twice or the same rows replaced twice."""
        committed_runs = [
            run for attempt_runs in self._sealed_attempts() for run in attempt_runs
        ]
        for run in runs:
            if self.is_finished(run.name) or any(
                run.name == other.name for other in committed_runs
            ):
                raise RunConflictError(f"the run {run.name} has been published already")
            for dataset, replaced_names in run.replaces.items():
                days = {self._runs[name].day for name in replaced_names}
                existing_runs = [
                    *committed_runs,
                    *(other for day in days for other in self._runs.finished(day)),
                ]
                other_runs = [
                    other for other in existing_runs if other.name not in replaced_names
                ]
                if conflicts := {
                    name
                    for other in other_runs
                    for name in other.replaces.get(dataset, ())
                    if name in replaced_names
                }:
                    raise RunConflictError(
                        f"another run has taken over the {dataset} of {', '.join(sorted(conflicts))}"
                    )

    def _publish(self, runs: Sequence[Run]) -> None:
        for dataset in DATASET_PARTITION_COLUMNS:
            self._publish_dataset(runs[0].attempt, dataset)
        for run in runs:
            if not self.is_finished(run.name):
                self._runs.record(run)

    def _publish_dataset(self, attempt_id: str, dataset: str) -> None:
        self._layout().publish(attempt_id, dataset)

    def _discard_superseded(self, runs: Sequence[Run]) -> None:
        if runs and self._discard and (paths := self._superseded_by(runs)):
            self._discard(paths)

    def _superseded_by(self, runs: Sequence[Run]) -> list[str]:
        layout = self._layout()
        finished_names = {run.name for run in runs}
        attempt_dirs = set(self._folder.glob(layout.attempt_folder("*")))
        attempt_dirs -= {layout.attempt_folder(run.attempt) for run in runs}
        attempt_dirs |= set(self._folder.glob(f"{STAGING}/*"))
        # An attempt is named after its first run, but its manifest is needed until its last run is recorded.
        pending_runs = [
            run
            for attempt_runs in self._sealed_attempts()
            for run in attempt_runs
            if not self.is_finished(run.name)
        ]
        attempt_dirs -= {f"{STAGING}/{run.attempt}" for run in pending_runs}
        obsolete_paths = {
            attempt_dir
            for attempt_dir in attempt_dirs
            if parse_run_name(attempt_dir) in finished_names
        }
        for run in runs:
            for dataset, replaced_names in run.replaces.items():
                suffix = FAILED_SUFFIX if dataset == QUARANTINE else ""
                partitions = {
                    (tenant + suffix, device)
                    for tenant, device in run.routes.get(dataset, ())
                }
                files = layout.files(
                    dataset, [self._runs[name] for name in replaced_names]
                )
                obsolete_paths |= {
                    file
                    for file in files
                    if dataset not in run.routes or tuple(files[file]) in partitions
                }
        return [self._folder.path(path) for path in sorted(obsolete_paths)]

    def _read(
        self, scan: ScanSpec, run_names: Sequence[str] | None, day: date | None = None
    ) -> DataFrame:
        finished_runs = self._runs.finished(day)
        runs = (
            _filter_active_runs(finished_runs, scan.dataset, day)
            if run_names is None
            else [self._runs[name] for name in run_names]
        )
        df = self._layout().read(scan, runs, day)
        if df is None:
            df = create_empty_dataframe(
                self.spark, f"{scan.schema()}, file string, run string"
            )
        if DATASET_PARTITION_COLUMNS[scan.dataset] == ROUTE_PARTITION_COLUMNS:
            df = _with_route(df, FAILED_SUFFIX if scan.dataset == QUARANTINE else "")
        for run in finished_runs:
            if routes := run.routes.get(scan.dataset):
                df = df.filter(
                    ~(
                        F.col("run").isin(list(run.replaces[scan.dataset]))
                        & matches_routes(routes)
                    )
                )
        return df.filter(F.col("run").isin([run.name for run in runs]))


def _with_route(df: DataFrame, suffix: str) -> DataFrame:
    # Spark reads empty-string partition values back as null, but route columns are never null.
    tenant = F.coalesce(F.left("tenant", F.length("tenant") - len(suffix)), F.lit(""))
    return df.withColumns(
        {"tenant_id": tenant, "device_id": F.coalesce("device", F.lit(""))}
    ).drop(*ROUTE_PARTITION_COLUMNS)


def _filter_active_runs(
    runs: Sequence[Run], dataset: str, day: date | None
) -> list[Run]:
    replaced_names = {
        name
        for run in runs
        if dataset not in run.routes
        for name in run.replaces.get(dataset, ())
    }
    return [
        run for run in runs if run.name not in replaced_names and day in (None, run.day)
    ]
