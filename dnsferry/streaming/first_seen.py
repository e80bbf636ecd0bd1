"""Streams that emit only the first occurrence of each key: lookup deduplication and new domain detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dnsferry.functions.times import HOUR
from dnsferry.functions.verdicts import is_blocked
from dnsferry.operators.names import with_hosts
from dnsferry.operators.skew import salted_join
from dnsferry.sources.inbox import find_hot_origins
from dnsferry.sources.logs import LOG_SCHEMA, LOG_TYPES
from dnsferry.streaming.base import (
    BatchTable,
    InboxStream,
    is_within_lateness,
    with_delivery_watermark,
)

_NOTICE_KEY = ["tenant_id", "base_domain"]
_NOTICE_SCHEMA = (
    "tenant_id string, base_domain string, first_batch_hour timestamp, lookups bigint, origins bigint, "
    "any_blocked boolean"
)


class DeduplicationStream(InboxStream):
    """Deduplicates lookups, appending each to a table once with its earliest `batch_hour`.

    State is retained for as long as a duplicate could arrive within the allowed lateness. Rows that arrive later
    or have no timestamp can't be deduplicated and are exposed through `set_aside`. Both outputs are partitions of
    one table, so they are committed together.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, state_dir: str, lateness: int = 48 * HOUR
    ):
        super().__init__(spark, inbox, state_dir)
        self._lateness = lateness
        self._lookups = BatchTable(
            self.home, "lookups", f"{LOG_SCHEMA}, fate string", partition_by=["fate"]
        )

    def results(self) -> DataFrame:
        return (
            self._lookups.read()
            .filter(F.col("fate") == "first_copy")
            .drop("fate", "batch")
        )

    def set_aside(self) -> DataFrame:
        """Return the rows that couldn't be deduplicated, with `fate` set to 'no_time' or 'too_late'."""
        return self._lookups.read().filter(F.col("fate") != "first_copy").drop("batch")

    def _writer(self) -> DataStreamWriter:
        source_df = self._arrivals()
        is_on_time = is_within_lateness(self._lateness)
        # dropDuplicates would keep an arbitrary row within a micro-batch, so aggregate to keep the earliest.
        lookups = (
            with_delivery_watermark(
                _with_batch_timestamp(source_df.filter(is_on_time)),
                source_df,
                self._lateness,
            )
            .groupBy(*(column for column in LOG_TYPES if column != "batch_hour"))
            .agg(F.min("batch_hour").alias("batch_hour"), _is_new())
        )
        new_lookups = lookups.filter("is_new").select(
            *LOG_TYPES, F.lit("first_copy").alias("fate")
        )
        rejection_reason = F.when(F.col("ts").isNull(), "no_time").otherwise("too_late")
        output_df = new_lookups.unionByName(
            source_df.filter(~is_on_time).withColumn("fate", rejection_reason)
        )
        return output_df.writeStream.outputMode("update").foreachBatch(
            self._lookups.append
        )


class NewDomainStream(InboxStream):
    """Emits one notification per tenant and base domain, summarising the delivery in which it first appeared.

    Seen domains are held in keyed state that never expires, and each micro-batch accesses only its own keys.
    `tenants` is the result of `origin_tenants`. To reduce skew, the join to it is salted for the origins that are
    hot when the stream starts.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, state_dir: str, tenants: DataFrame
    ):
        super().__init__(spark, inbox, state_dir)
        self._tenants = tenants
        self._notices = BatchTable(self.home, "notices", _NOTICE_SCHEMA)

    def results(self) -> DataFrame:
        return self._notices.read().drop("batch")

    def _writer(self) -> DataStreamWriter:
        source_df = with_hosts(self._arrivals())
        lookups = source_df.select(
            "origin_id",
            "base_domain",
            "batch_hour",
            "ts",
            is_blocked().alias("blocked"),
        )
        hot_origins = find_hot_origins(self.spark, self.inbox)
        lookups = salted_join(
            lookups,
            self._tenants,
            "origin_id",
            hot_origins,
            F.struct("ts", "base_domain"),
        ).drop("ts")
        new_domains = (
            _with_batch_timestamp(lookups)
            .groupBy(*_NOTICE_KEY)
            .agg(_is_new())
            .filter("is_new")
        )
        output_df = lookups.unionByName(new_domains, allowMissingColumns=True)
        return output_df.writeStream.outputMode("update").foreachBatch(self._announce)

    def _announce(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the new domain notifications for a micro-batch.

        `batch_df` holds the lookups, plus a marker row with a null `batch_hour` for each domain new to its tenant.
        """
        hourly_stats = F.struct(
            F.col("batch_hour").alias("first_batch_hour"),
            "lookups",
            "origins",
            "any_blocked",
        )
        domains = (
            batch_df.groupBy(*_NOTICE_KEY, "batch_hour", "is_new")
            .agg(
                F.count("*").alias("lookups"),
                F.count_distinct("origin_id").alias("origins"),
                F.bool_or("blocked").alias("any_blocked"),
            )
            .groupBy(*_NOTICE_KEY)
            .agg(
                F.min_by(hourly_stats, "batch_hour").alias("earliest"),
                F.bool_or("is_new").alias("is_new"),
            )
        )
        self._notices.append(
            domains.filter("is_new").select(*_NOTICE_KEY, "earliest.*"), batch_id
        )


def _with_batch_timestamp(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `handled_at`.

    In a streaming query, `current_timestamp` identifies the micro-batch and is stable across replays.
    """
    return df.withColumn("handled_at", F.current_timestamp())


def _is_new() -> Column:
    """Check whether a group of rows from `_with_batch_timestamp` first appeared in the current micro-batch."""
    return (F.min("handled_at") == F.max("handled_at")).alias("is_new")
