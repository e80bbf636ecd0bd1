"""Output datasets and the three directory layouts available for storing them."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.storage.files import Folder
from dnsferry.storage.runs import Run

DELIVERIES = "deliveries"
QUARANTINE = "quarantine"
REJECTED = "set_aside"
OUTCOMES = "outcomes"
METRICS = "metrics"
FAILED_SUFFIX = "_failed"
STAGING = "_staging"

ROUTE_PARTITION_COLUMNS = ["tenant", "device"]
# Datasets in publish order, each mapped to its partition columns (excluding day).
DATASET_PARTITION_COLUMNS = {
    DELIVERIES: ROUTE_PARTITION_COLUMNS,
    QUARANTINE: ROUTE_PARTITION_COLUMNS,
    REJECTED: ["kind"],
    OUTCOMES: [],
    METRICS: [],
}

# The placeholder Spark writes for an empty-string partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ScanSpec(NamedTuple):
    """The format, columns and reader options used to read a dataset."""

    dataset: str
    source: str
    columns: str
    options: dict[str, str]

    def schema(self) -> str:
        return ", ".join(
            [
                self.columns,
                *(
                    f"{column} string"
                    for column in DATASET_PARTITION_COLUMNS[self.dataset]
                ),
                "day date",
            ]
        )


class Layout(ABC):
    """Base class for output directory layouts.

    In every layout, an attempt writes `dataset=N/run=R/day=Y/COLUMN=V/part-*` under its own directory.
    """

    def __init__(self, output_dir: Folder):
        self._output = output_dir

    @abstractmethod
    def attempt_folder(self, attempt: str) -> str:
        """Return the directory that an attempt writes to."""

    @abstractmethod
    def publish(self, attempt: str, dataset: str) -> None:
        """Publish a sealed attempt's files to their final location. Safe to retry after an interruption."""

    @abstractmethod
    def files(self, dataset: str, runs: Sequence[Run]) -> dict[str, list[str]]:
        """Map each published file of the given runs to its partition values."""

    @abstractmethod
    def read(
        self, scan: ScanSpec, runs: Sequence[Run], day: date | None
    ) -> DataFrame | None:
        """Read the rows of `runs` with their partition columns, `day`, `file` and `run`.

        The result may also include rows from other runs. Return None if there are no files.
        """


class HiveLayout(Layout):
    """Hive-style partitioning for query engines: `deliveries/tenant=T/device=D/day=2024-03-14/RUN.part-*`."""

    def attempt_folder(self, attempt: str) -> str:
        return f"{STAGING}/{attempt}"

    def publish(self, attempt: str, dataset: str) -> None:
        target_paths = {}
        for staged_path in self._output.glob(
            _attempt_files_glob(self.attempt_folder(attempt), dataset, "*")
        ):
            run, day, *partitions, file = staged_path.split("/")[3:]
            target_paths[staged_path] = (
                f"{self._folder(dataset, partitions, day)}/{_parse_partition_value(run)}.{file}"
            )
        self._output.move_all(target_paths)

    def files(self, dataset: str, runs: Sequence[Run]) -> dict[str, list[str]]:
        run_names = {run.name for run in runs}
        days = sorted({run.day for run in runs})
        paths = [
            path
            for day in days
            for path in self._output.glob(f"{self._folders(dataset, day)}/*.part-*")
        ]
        return {
            path: self._levels_of(dataset, path)
            for path in paths
            if parse_run_name(path) in run_names
        }

    def read(
        self, scan: ScanSpec, runs: Sequence[Run], day: date | None
    ) -> DataFrame | None:
        root = self._root(scan.dataset)
        dir_glob = self._folders(scan.dataset, day) if day else root
        return self._load(
            dir_glob, scan, scan.schema(), basePath=self._output.path(root)
        )

    def _load(
        self, dir_glob: str, scan: ScanSpec, schema: str, **options: str
    ) -> DataFrame | None:
        if not self._output.glob(dir_glob):
            return None
        df = self._output.spark.read.load(
            self._output.path(dir_glob), scan.source, schema, **scan.options, **options
        )
        file_name = F.col("_metadata.file_name")
        return df.withColumns(
            {"file": file_name, "run": F.substring_index(file_name, ".", 1)}
        )

    def _root(self, dataset: str) -> str:
        return dataset

    def _folder(self, dataset: str, partitions: Sequence[str], day: str) -> str:
        return "/".join([self._root(dataset), *partitions, day])

    def _folders(self, dataset: str, day: date | None) -> str:
        return self._folder(
            dataset,
            [f"{column}=*" for column in DATASET_PARTITION_COLUMNS[dataset]],
            f"day={day or '*'}",
        )

    def _levels_of(self, dataset: str, path: str) -> list[str]:
        return [
            _parse_partition_value(segment)
            for segment in path.split("/")[
                -2 - len(DATASET_PARTITION_COLUMNS[dataset]) : -2
            ]
        ]


class PlainLayout(HiveLayout):
    """Plain directories for tenants to read: `T/D/norm/2024-03-14/RUN.part-*`, with failed records under `T_failed`.

    IDs are percent-encoded except for ASCII letters, digits and hyphens, and an empty ID becomes `%`. A tenant
    therefore cannot collide with a failure directory or with `run.data`, which holds the other datasets in the
    Hive layout.
    """

    _FILES = {DELIVERIES: "*.txt.gz", QUARANTINE: "*.json.gz"}
    _SUFFIXES = {DELIVERIES: "", QUARANTINE: FAILED_SUFFIX}

    def read(
        self, scan: ScanSpec, runs: Sequence[Run], day: date | None
    ) -> DataFrame | None:
        if scan.dataset not in self._FILES:
            return super().read(scan, runs, day)
        dir_glob = self._folders(scan.dataset, day)
        file_glob = self._FILES[scan.dataset]
        if (
            df := self._load(dir_glob, scan, scan.columns, pathGlobFilter=file_glob)
        ) is None:
            return None
        reversed_parts = F.reverse(
            F.split(
                F.replace(F.col("_metadata.file_path"), F.lit("%25"), F.lit("%")), "/"
            )
        )
        tenant, device = (
            F.url_decode(F.regexp_replace(reversed_parts[i], "%(?![0-9A-F])", ""))
            for i in (4, 3)
        )
        return df.withColumns(
            {"tenant": tenant, "device": device, "day": reversed_parts[1].cast("date")}
        )

    def _root(self, dataset: str) -> str:
        return f"run.data/{dataset}"

    def _folder(self, dataset: str, partitions: Sequence[str], day: str) -> str:
        if dataset not in self._FILES:
            return super()._folder(dataset, partitions, day)
        (tenant, device), suffix = (
            map(_parse_partition_value, partitions),
            self._SUFFIXES[dataset],
        )
        return f"{_encode_path_segment(tenant.removesuffix(suffix))}{suffix}/{_encode_path_segment(device)}/norm/{_parse_partition_value(day)}"

    def _folders(self, dataset: str, day: date | None) -> str:
        return (
            f"[^_]*/*/norm/{day or '*'}"
            if dataset in self._FILES
            else super()._folders(dataset, day)
        )

    def _levels_of(self, dataset: str, path: str) -> list[str]:
        if dataset not in self._FILES:
            return super()._levels_of(dataset, path)
        return [
            unquote(re.sub("%(?![0-9A-F])", "", segment))
            for segment in path.split("/")[:2]
        ]


class InPlaceLayout(Layout):
    """Object store layout: `runs/attempt=A/dataset=deliveries/run=RUN/day=2024-03-14/tenant=T/device=D/part-*`.

    Files stay where the tasks wrote them and are published atomically by the ledger entry that names their attempt.
    Readers must resolve files through that entry, as `DeliveryStore` does.
    """

    def attempt_folder(self, attempt: str) -> str:
        return f"runs/attempt={attempt}"

    def publish(self, attempt: str, dataset: str) -> None:
        """Do nothing, as the files are already in their final location."""

    def files(self, dataset: str, runs: Sequence[Run]) -> dict[str, list[str]]:
        patterns = [
            _attempt_files_glob(self.attempt_folder(run.attempt), dataset, run.name)
            for run in runs
        ]
        paths = [path for pattern in patterns for path in self._output.glob(pattern)]
        return {
            path: [_parse_partition_value(segment) for segment in path.split("/")[5:-1]]
            for path in paths
        }

    def read(
        self, scan: ScanSpec, runs: Sequence[Run], day: date | None
    ) -> DataFrame | None:
        attempts = sorted({run.attempt for run in runs if scan.dataset in run.datasets})
        if not attempts:
            return None
        paths = [
            self._output.path(f"{self.attempt_folder(attempt)}/dataset={scan.dataset}")
            for attempt in attempts
        ]
        reader = self._output.spark.read.option("basePath", self._output.path("runs"))
        df = reader.load(
            paths, scan.source, f"{scan.schema()}, run string", **scan.options
        )
        return df.withColumn("file", F.col("_metadata.file_name")).drop(
            "attempt", "dataset"
        )


LAYOUTS: dict[str, type[Layout]] = {
    "keyed": HiveLayout,
    "plain": PlainLayout,
    "in-place": InPlaceLayout,
}


def parse_run_name(path: str) -> str:
    """Extract the run name from the path of a moved file or an attempt directory."""
    return path.rpartition("/")[2].removeprefix("attempt=").partition(".")[0]


def _attempt_files_glob(attempt_dir: str, dataset: str, run_name: str) -> str:
    partition_glob = "".join(
        f"{column}=*/" for column in DATASET_PARTITION_COLUMNS[dataset]
    )
    return (
        f"{attempt_dir}/dataset={dataset}/run={run_name}/day=*/{partition_glob}part-*"
    )


def _parse_partition_value(level: str) -> str:
    value = level.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def _encode_path_segment(segment: str) -> str:
    return (
        re.sub(
            rb"[^A-Za-z0-9-]", lambda match: b"%%%02X" % ord(match[0]), segment.encode()
        ).decode()
        or "%"
    )
