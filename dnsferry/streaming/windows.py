"""Windowed streaming aggregations over lookups: NXDOMAIN bursts and activity sessions."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dnsferry.functions.times import HOUR, MINUTE
from dnsferry.functions.verdicts import is_blocked
from dnsferry.operators.names import with_hosts
from dnsferry.streaming.base import (
    BatchTable,
    InboxStream,
    is_within_lateness,
    with_delivery_watermark,
)


class WindowedStream(InboxStream):
    """Appends each window to the `settled` table once the watermark passes it, then evicts it from state.

    Open windows remain in the state store. `results` snapshots them into the `open` table and returns both
    finalised and open windows, so callers don't have to wait for the allowed lateness to elapse.
    """

    SCHEMA: str
    # Spark assigns IDs to a query's stateful operators starting from the sink.
    WINDOW_OPERATOR = 0

    def __init__(
        self, spark: SparkSession, inbox_dir: str, home_dir: str, lateness: int
    ):
        super().__init__(spark, inbox_dir, home_dir)
        self._lateness = lateness
        self._settled = BatchTable(self.home, "settled", self.SCHEMA)
        self._open = BatchTable(self.home, "open", self.SCHEMA)

    def results(self) -> DataFrame:
        last_batch_id = self._snapshot()
        batch_column = F.col("batch")
        finalised = self._settled.read().filter(batch_column <= last_batch_id)
        return finalised.unionByName(
            self._open.read().filter(batch_column == last_batch_id)
        ).drop("batch")

    def _snapshot(self) -> int:
        """Snapshot the last micro-batch's open windows, unless already saved, and return its batch ID."""
        last_batch_id = self.last_batch()
        if last_batch_id >= 0 and not self._open.has(last_batch_id):
            state = self.spark.read.load(
                self.checkpoint,
                "statestore",
                batchId=last_batch_id,
                operatorId=self.WINDOW_OPERATOR,
            )
            self._open.append(self._from_state(state), last_batch_id)
        return last_batch_id

    def _writer(self) -> DataStreamWriter:
        source = self._arrivals()
        lookups = self._relevant(
            source.filter(
                F.col("origin_id").isNotNull() & is_within_lateness(self._lateness)
            )
        )
        windows = self._windows(
            with_delivery_watermark(lookups, source, self._lateness)
        )
        return windows.writeStream.outputMode("append").foreachBatch(
            self._settled.append
        )

    @abstractmethod
    def _relevant(self, lookups: DataFrame) -> DataFrame:
        """Select the rows and columns needed for the window aggregation."""

    @abstractmethod
    def _windows(self, lookups: DataFrame) -> DataFrame:
        """Build the streaming aggregation, with the columns of `SCHEMA`."""

    @abstractmethod
    def _from_state(self, state: DataFrame) -> DataFrame:
        """Convert the state of the open windows into the rows that `_windows` would emit."""


class BurstStream(WindowedStream):
    """Alerts when an origin queries many nonexistent hosts within ten minutes, as malware seeking its C2 server does.

    The state has a row per host rather than a set per origin, so a high-volume origin doesn't skew one task.
    Alerts can't wait for the watermark, so provisional ones are written to the `open` table after each micro-batch.
    """

    SCHEMA = "origin_id bigint, window_start timestamp, hosts bigint, lookups bigint"
    WINDOW_OPERATOR = 1

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        home_dir: str,
        lateness: int = 6 * HOUR,
        min_hosts: int = 10,
    ):
        super().__init__(spark, inbox_dir, home_dir, lateness)
        self._min_hosts = min_hosts

    def _after_commit(self) -> None:
        self._snapshot()

    def _relevant(self, lookups: DataFrame) -> DataFrame:
        return with_hosts(lookups.filter(F.col("handling") == "nxdomain")).select(
            "origin_id", "host", "ts"
        )

    def _windows(self, lookups: DataFrame) -> DataFrame:
        return self._bursts(
            lookups.groupBy(
                F.window("ts", "10 minutes", "5 minutes"), "origin_id", "host"
            ).count()
        )

    def _from_state(self, state: DataFrame) -> DataFrame:
        return self._bursts(state.select("key.*", "value.count"))

    def _bursts(self, host_counts: DataFrame) -> DataFrame:
        windows = host_counts.groupBy("window", "origin_id").agg(
            F.count("*").alias("hosts"), F.sum("count").alias("lookups")
        )
        bursts = windows.filter(F.col("hosts") >= self._min_hosts)
        return bursts.select(
            "origin_id", F.col("window.start").alias("window_start"), "hosts", "lookups"
        )


class SessionStream(WindowedStream):
    """Sessionises each origin's lookups, starting a new session after more than `gap` seconds of inactivity.

    A late lookup can merge two sessions. Each task pre-aggregates its lookups into sessions before the shuffle
    (see `STREAM_SETTINGS`), so a busy origin such as a gateway shuffles a few rows rather than all of its lookups.
    """

    SCHEMA = "origin_id bigint, session_start timestamp, session_end timestamp, lookups bigint, blocked_lookups bigint"

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        home_dir: str,
        lateness: int = 24 * HOUR,
        gap: int = 30 * MINUTE,
    ):
        super().__init__(spark, inbox_dir, home_dir, lateness)
        self._gap = gap

    def _relevant(self, lookups: DataFrame) -> DataFrame:
        return lookups.select(
            "origin_id", "ts", is_blocked().cast("int").alias("blocked")
        )

    def _windows(self, lookups: DataFrame) -> DataFrame:
        sessions = lookups.groupBy(
            "origin_id", F.session_window("ts", f"{self._gap} seconds")
        ).agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("lookups"),
            F.sum("blocked").alias("blocked_lookups"),
        )
        return sessions.drop("session_window")

    def _from_state(self, state: DataFrame) -> DataFrame:
        sessions = state.select(
            "key.origin_id", "value.min", "value.max", "value.count", "value.sum"
        )
        return sessions.toDF(
            "origin_id", "session_start", "session_end", "lookups", "blocked_lookups"
        )
