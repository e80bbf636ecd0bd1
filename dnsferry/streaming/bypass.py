"""Alerts for origins whose lookup of a domain is allowed within minutes of being blocked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dnsferry.functions.times import HOUR, MICROS, MINUTE, micros_between, time_bucket
from dnsferry.functions.verdicts import lookup_verdict
from dnsferry.operators.names import with_hosts
from dnsferry.storage.files import DiscardCallback
from dnsferry.storage.standing import VersionedTable
from dnsferry.streaming.base import BatchTable, InboxStream, is_within_lateness

_VERDICT_SCHEMA = "origin_id bigint, base_domain string, ts timestamp, blocked boolean, batch_hour timestamp"
_ALERT_SCHEMA = (
    "origin_id bigint, base_domain string, blocked_ts timestamp, first_pass_ts timestamp, passes bigint, "
    "settled boolean"
)


def detect_bypasses(verdicts: DataFrame, within: int) -> DataFrame:
    """Return the blocked lookups that are followed by allowed lookups at most `within` seconds later.

    `verdicts` must be distinct on (origin_id, base_domain, ts, blocked).

    A range join would produce every blocked/allowed pair. Instead, take the difference between the running count
    of allowed lookups at the block and `within` seconds later. Each count covers two time buckets of that length,
    with allowed lookups replicated to the preceding bucket, so a hot origin is sorted in many small partitions.
    """
    within_micros = within * MICROS
    bucket = time_bucket(F.col("ts"), within)
    ts_micros = F.unix_micros("ts")

    def make_marker(target_bucket: Column, position: Column, sign: int) -> Column:
        return F.struct(
            target_bucket.alias("slot"), position.alias("at"), F.lit(sign).alias("sign")
        )

    blocked_markers = F.array(
        make_marker(bucket, ts_micros, -1),
        make_marker(bucket, ts_micros + within_micros, 1),
    )
    allowed_markers = F.array(
        make_marker(bucket, ts_micros, 0), make_marker(bucket - 1, ts_micros, 0)
    )
    markers = verdicts.select(
        "*",
        F.inline(F.when(F.col("blocked"), blocked_markers).otherwise(allowed_markers)),
    )

    partition_cols = ["origin_id", "base_domain", "slot"]
    window = Window.partitionBy(*partition_cols)
    allowed_ts = F.when(F.col("sign") == 0, F.col("ts"))
    lookahead_window = window.orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    running_counts = markers.withColumns(
        {
            "passes_so_far": F.count(allowed_ts).over(window.orderBy("at")),
            "next_pass": F.min(allowed_ts).over(lookahead_window),
        }
    )
    grouped_blocks = running_counts.filter(F.col("sign") != 0).groupBy(
        *partition_cols, F.col("ts").alias("blocked_ts")
    )
    block_stats = grouped_blocks.agg(
        F.min("next_pass").alias("first_pass_ts"),
        F.sum(F.col("sign") * F.col("passes_so_far")).alias("passes"),
    )
    return block_stats.filter(F.col("passes") > 0).drop("slot")


class BypassStream(InboxStream):
    """Runs `detect_bypasses` incrementally, regardless of the order in which blocked and allowed lookups arrive.

    A versioned state table retains only the verdicts that an on-time lookup could still match. Each micro-batch
    writes the alerts for those verdicts: `settled` alerts are final, and the rest are superseded by the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        state_dir: str,
        lateness: int = 6 * HOUR,
        within: int = 10 * MINUTE,
        discard: DiscardCallback | None = None,
    ):
        super().__init__(spark, inbox, state_dir)
        self._lateness = lateness
        self._within = within
        self._recent = VersionedTable(
            spark, self.home.path("recent"), _VERDICT_SCHEMA, discard
        )
        self._alerts = BatchTable(self.home, "alerts", _ALERT_SCHEMA)

    def results(self) -> DataFrame:
        last_batch = self.last_batch()
        batch = F.col("batch")
        return (
            self._alerts.read()
            .filter((batch == last_batch) | (F.col("settled") & (batch < last_batch)))
            .drop("settled", "batch")
        )

    def _writer(self) -> DataStreamWriter:
        lookups = self._arrivals().withColumn("blocked", lookup_verdict() == 1)
        valid_lookups = lookups.filter(is_within_lateness(self._lateness)).dropna(
            subset=["origin_id", "blocked"]
        )
        verdicts = with_hosts(valid_lookups).select(
            "origin_id", "base_domain", "ts", "blocked", "batch_hour"
        )
        return verdicts.writeStream.foreachBatch(self._raise_alerts)

    def _raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._recent.notes().get("batch") != batch_id:
            previous_verdicts = self._recent.read()
            verdicts = batch_df.unionByName(
                previous_verdicts.filter(
                    ~self._is_settled(F.col("ts"), previous_verdicts)
                )
            )
            grouped_verdicts = verdicts.groupBy(
                "origin_id", "base_domain", "ts", "blocked"
            )
            self._recent.update(
                grouped_verdicts.agg(F.max("batch_hour").alias("batch_hour")),
                batch=batch_id,
            )
        recent_verdicts = self._recent.read()
        is_final = self._is_settled(F.col("blocked_ts"), recent_verdicts)
        self._alerts.append(
            detect_bypasses(recent_verdicts, self._within).withColumn(
                "settled", is_final
            ),
            batch_id,
        )

    def _is_settled(self, ts: Column, verdicts: DataFrame) -> Column:
        """Check that no on-time lookup in a later delivery can fall in the detection window after `ts`."""
        max_batch_hour = verdicts.agg(F.max("batch_hour")).scalar()
        return (
            micros_between(ts, max_batch_hour)
            > (self._lateness + self._within) * MICROS
        )
