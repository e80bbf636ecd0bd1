"""Runs, the units in which output is published, and the metadata that tracks them in an output location.

_runs/RUN.json             commit entry; the single source of truth for whether RUN has finished
_days/2024-03-14/RUN/      index marker: RUN adds or replaces output for that day, so other days can skip its entry
_started/RUN/2024-03-14/   marker for the day on which RUN first started
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.storage.files import Folder
from dnsferry.storage.ledger import Ledger


@dataclass(frozen=True)
class Run:
    """One unit of output for one processing day.

    Attributes:
        replaces: for each dataset, the earlier runs whose rows are superseded once this run finishes.
        routes: for the datasets listed here, restricts replacement to these (tenant, device) pairs.
        inputs: a digest of the log files that the run read.
        attempt, datasets: the published attempt and the datasets it contains. Set by the store.
    """

    name: str
    day: date
    replaces: Mapping[str, Sequence[str]] = field(default_factory=dict)
    routes: Mapping[str, Sequence[Sequence[str]]] = field(default_factory=dict)
    inputs: str | None = None
    attempt: str | None = None
    datasets: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.name):
            raise ValueError(
                f"a run name takes letters, digits, '-' and '_' only, not {self.name!r}"
            )

    def as_facts(self) -> dict[str, Any]:
        return asdict(self) | {"day": self.day.isoformat()}

    @classmethod
    def from_facts(cls, metadata: Mapping[str, Any]) -> Run:
        return cls(**{**metadata, "day": date.fromisoformat(metadata["day"])})

    def claim(self, df: DataFrame) -> DataFrame:
        """Add the `run` and `day` columns that identify rows as this run's output."""
        return df.withColumns({"run": F.lit(self.name), "day": F.lit(self.day)})


class RunLedger:
    def __init__(self, output_dir: Folder):
        self._output = output_dir
        self._finished = Ledger(output_dir.spark, output_dir.path("_runs"))
        self._known: dict[str, Run] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._known or name in self._finished

    def __getitem__(self, name: str) -> Run:
        if name not in self._known:
            self._known[name] = Run.from_facts(self._finished.facts(name))
        return self._known[name]

    def finished(self, day: date | None = None) -> list[Run]:
        """Return all finished runs, or only those that affect `day` if it is given."""
        if day is None:
            return [self[name] for name in self._finished.names()]
        return [
            self[name] for name in self._output.children(f"_days/{day}") if name in self
        ]

    def first_day(self, run: Run) -> date:
        """Return the day a run with this name first started, recording `run.day` on the first attempt."""
        if start_days := self._output.children(f"_started/{run.name}"):
            return date.fromisoformat(start_days[0])
        self._output.make_folder(f"_started/{run.name}/{run.day}")
        return run.day

    def record(self, run: Run) -> None:
        for day in {
            run.day,
            *(self[name].day for names in run.replaces.values() for name in names),
        }:
            self._output.make_folder(f"_days/{day}/{run.name}")
        self._finished.record(run.name, run.as_facts())
