"""Streaming version of the main job: each hourly log batch is normalised independently and delivered on arrival."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dnsferry.operators import events
from dnsferry.operators.feeds import TYPED_FEED
from dnsferry.plans.config import RunConfig
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.sources.inbox import stream_lines
from dnsferry.sources.logs import LOOKUP_COLUMNS, TEXT_FIELDS, split_log_lines
from dnsferry.storage.deliveries import DeliveryStore
from dnsferry.storage.ledger import Ledger
from dnsferry.storage.runs import Run
from dnsferry.streaming.base import InboxStream

FIRST_EXPORT = "first"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class _Export:
    """An identity export and its effective `batch_hour` range [start, end), in epoch microseconds."""

    name: str
    path: str
    start: int = -(2**63)
    end: int = 2**63 - 1


class DeliveryStream(InboxStream):
    """Delivers logs from the inbox `config.logs` to the current day's partition of `config.output`.

    Each micro-batch is a run named after its batch ID, so a batch replayed after a restart is completed or skipped
    rather than delivered twice. Identities, the tenant map and the label flag are reloaded for each micro-batch.
    """

    def __init__(self, spark: SparkSession, config: RunConfig, state_dir: str):
        super().__init__(spark, config.logs, state_dir)
        self.config = config
        self.store = DeliveryStore(spark, config.output, layout=config.layout)
        self._switches = Ledger(spark, self.home.path("exports"))

    def switch_export(self, name: str, path: str, effective_from: datetime) -> None:
        """Switch to another identity export for deliveries starting at `effective_from` (timezone-aware).

        A running stream picks up the change in its next micro-batch. Output already delivered is unaffected.
        """
        self._switches.record(
            name,
            {
                "path": path,
                "start": (effective_from - _EPOCH) // timedelta(microseconds=1),
            },
        )

    def results(self) -> DataFrame:
        """Return the delivered events with their `batch_hour` and `export_name`. Requires `config.keep_outcomes`."""
        outcomes = self.store.outcomes("batch_hour timestamp", "export_name string")
        return events.select_delivered(outcomes, before=["batch_hour", "export_name"])

    def _writer(self) -> DataStreamWriter:
        if self.config.feed is TYPED_FEED:
            lookups = self._arrivals().select(*LOOKUP_COLUMNS, "batch_hour")
        else:
            lines = stream_lines(self.spark, self.inbox, self.config.line_end)
            lookups = split_log_lines(lines).select(*TEXT_FIELDS, "batch_hour")
        return lookups.writeStream.foreachBatch(self._deliver)

    def _deliver(self, lookups: DataFrame, batch_id: int) -> None:
        with DeliveryJob(
            lookups.sparkSession, replace(self.config, processing_day=None)
        ) as job:
            run = Run(f"stream-{self.stream_id()}-{batch_id}", job.day)
            if not job.is_done(run):
                outcome_dfs = [
                    _compute_export_outcomes(export, lookups, job)
                    for export in self._exports_for(lookups)
                ]
                job.publish(
                    run.claim(reduce(DataFrame.unionByName, outcome_dfs)), [run]
                )

    def _exports_for(self, lookups: DataFrame) -> list[_Export]:
        """Return the exports that overlap the lookups' `batch_hour` range. Others aren't read and may no longer exist."""
        later_exports = [
            _Export(name, **self._switches.facts(name))
            for name in self._switches.names()
        ]
        exports = [
            _Export(FIRST_EXPORT, self.config.identities),
            *sorted(later_exports, key=lambda export: export.start),
        ]
        if not later_exports:
            return exports
        hour_micros = F.unix_micros("batch_hour")
        min_hour, max_hour = lookups.agg(F.min(hour_micros), F.max(hour_micros)).first()
        if min_hour is None:
            return exports[-1:]
        intervals = [
            *(
                replace(export, end=next_export.start)
                for export, next_export in zip(exports, exports[1:])
            ),
            exports[-1],
        ]
        return [
            export
            for export in intervals
            if export.start <= max_hour and min_hour < export.end
        ]


def _compute_export_outcomes(
    export: _Export, lookups: DataFrame, job: DeliveryJob
) -> DataFrame:
    hour_micros = F.unix_micros("batch_hour")
    lookups_in_range = lookups.filter(
        (hour_micros >= export.start) & (hour_micros < export.end)
    )
    outcomes = job.outcomes(
        lookups_in_range, job.recipients(export.path), within=["batch_hour"]
    )
    return outcomes.withColumn("export_name", F.lit(export.name))
