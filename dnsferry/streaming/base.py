"""Shared streaming infrastructure: query startup and late data handling."""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dnsferry.functions.times import MICROS, micros_between
from dnsferry.session import borrowed, is_local, tune_session
from dnsferry.sources.inbox import stream_lookups
from dnsferry.storage.files import Folder, OwnedFolder

_START_LOCK = threading.Lock()
_STATE_STORE = "spark.sql.streaming.stateStore"
_WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"

# Streaming defaults, applied unless the session overrides them. They keep state off-heap and merge session
# windows within each partition before the shuffle, so a hot origin doesn't send all its lookups to one task.
STREAM_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class InboxStream(ABC):
    """Base class for streams that read `inbox` and store their checkpoint and tables under `state_dir`.

    Each micro-batch reads all pending deliveries. Spark can only rate-limit files in modification time order, which
    may differ from delivery hour order and would let the watermark advance past unread lookups.
    """

    def __init__(self, spark: SparkSession, inbox: str, state_dir: str):
        self.spark = tune_session(spark)
        self.inbox = inbox
        self.home = Folder(spark, state_dir)
        self.checkpoint = self.home.path("checkpoint")

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger, resuming from its checkpoint."""
        return self._started(self._writer().trigger(processingTime=every))

    def follow(self, every: str = "1 minute") -> None:
        """Start the query and block until it terminates, keeping its tables up to date."""
        query = self.start(every)
        while not query.awaitTermination(timeout=1):
            self._after_commit()

    def catch_up(self) -> None:
        """Process all pending deliveries, then stop."""
        self._started(self._writer().trigger(availableNow=True)).awaitTermination()
        self._after_commit()

    def stream_id(self) -> str:
        """Return the query ID that scopes this stream's batch IDs. It is stable for the life of the checkpoint."""
        return json.loads(self.home.read_text("checkpoint/metadata"))["id"]

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return max(
            (
                int(path.rpartition("/")[2])
                for path in self.home.glob("checkpoint/commits/[0-9]*")
            ),
            default=-1,
        )

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the stream's output for the deliveries processed so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the streaming query from source to sink."""

    def _after_commit(self) -> None:
        """Write output that depends on a committed micro-batch. This hook is polled frequently and may be a no-op."""

    def _arrivals(self) -> DataFrame:
        return stream_lookups(self.spark, self.inbox)

    def _started(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with `STREAM_SETTINGS` applied temporarily.

        A query copies the session config at startup, so the settings don't have to leak to other streams.
        """
        # State partitions are never coalesced, so Spark's default of 200 is far too many in local mode.
        cores = self.spark.sparkContext.defaultParallelism
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(cores)} if is_local(self.spark) else {}
        )
        with _START_LOCK, borrowed(self.spark, STREAM_SETTINGS | shuffle_conf):
            return writer.option("checkpointLocation", self.checkpoint).start()


class BatchTable:
    """A Parquet table partitioned by micro-batch, with atomic, idempotent appends."""

    def __init__(
        self, base_dir: Folder, name: str, schema: str, partition_by: Sequence[str] = ()
    ):
        self._home = base_dir
        self._name = name
        self._schema = schema
        self._partition_by = list(partition_by)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. A replay of an existing batch is computed to restore state, but its output is discarded."""
        staging_name = f"_draft-{uuid4().hex}"
        staging_dir = OwnedFolder(self._home.spark, self._home.path(staging_name))
        try:
            df.write.parquet(staging_dir.root, partitionBy=self._partition_by)
            if not self.has(batch_id):
                self._home.move(staging_name, f"{self._name}/batch={batch_id}")
        finally:
            staging_dir.remove()

    def has(self, batch_id: int) -> bool:
        return self._home.exists(f"{self._name}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all batches, with the batch ID in the `batch` column."""
        self._home.make_folder(self._name)
        return self._home.spark.read.schema(f"{self._schema}, batch bigint").parquet(
            self._home.path(self._name)
        )


def is_within_lateness(lateness: int) -> Column:
    """Check that a lookup's `ts` is non-null and at most `lateness` seconds before its `batch_hour`."""
    return F.col("ts").isNotNull() & (
        micros_between(F.col("ts"), F.col("batch_hour")) <= lateness * MICROS
    )


def with_delivery_watermark(
    df: DataFrame, source_df: DataFrame, lateness: int
) -> DataFrame:
    """Add a watermark on `ts` that never advances past a row that `is_within_lateness` would still accept.

    A standard watermark tracks the maximum `ts`, so one resolver with a fast clock would make all other
    lookups late. Spark uses the minimum of a query's watermarks, so a second watermark, on an empty branch
    that tracks the `batch_hour` of `source_df`, bounds it by delivery time.
    """
    if df.sparkSession.conf.get(_WATERMARK_POLICY).lower() != "min":
        raise ValueError(
            f"{_WATERMARK_POLICY} must be 'min', or timely lookups would be dropped"
        )
    delay = f"{lateness + 1} seconds"
    watermark_df = (
        source_df.select(F.col("batch_hour").alias("ts"))
        .withWatermark("ts", delay)
        .filter(F.col("ts").isNull())
    )
    return df.withWatermark("ts", delay).unionByName(
        watermark_df, allowMissingColumns=True
    )
