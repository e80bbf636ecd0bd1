"""Alerts for inactive devices, raised while the inactivity is ongoing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dnsferry.functions.times import HOUR, MICROS, micros_between
from dnsferry.operators.routing import ROUTE_COLUMNS
from dnsferry.storage.files import DiscardCallback
from dnsferry.storage.standing import VersionedTable
from dnsferry.storage.workspace import Workspace
from dnsferry.streaming.base import BatchTable, InboxStream

_STATUS_SCHEMA = "tenant_id string, device_id string, judged_at timestamp, last_ts timestamp, silent boolean"


class DeviceInactivityStream(InboxStream):
    """Evaluates every known device at the end of each delivery and records when it becomes inactive or recovers.

    A device is inactive if its latest lookup is more than `inactivity_seconds` old. Lookups timestamped at or after
    the end of their delivery are ignored. The state is one row per device. `devices` is the result of
    `map_origins_to_devices`.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        home_dir: str,
        devices: DataFrame,
        inactivity_seconds: int = 6 * HOUR,
        discard: DiscardCallback | None = None,
    ):
        super().__init__(spark, inbox_dir, home_dir)
        self._devices = devices
        self._longer_than = inactivity_seconds
        self._status = VersionedTable(
            spark, self.home.path("status"), _STATUS_SCHEMA, discard
        )
        self._changes = BatchTable(self.home, "changes", _STATUS_SCHEMA)

    def results(self) -> DataFrame:
        """Return one row per alert, with a null `cleared_at` while the alert is open."""
        cleared_at = F.lead("judged_at").over(
            Window.partitionBy(*ROUTE_COLUMNS).orderBy("judged_at")
        )
        alerts = (
            self._changes.read().withColumn("cleared_at", cleared_at).filter("silent")
        )
        return alerts.select(
            *ROUTE_COLUMNS,
            F.col("judged_at").alias("raised_at"),
            "last_ts",
            "cleared_at",
        )

    def _writer(self) -> DataStreamWriter:
        delivery_end = F.timestamp_micros(F.unix_micros("batch_hour") + HOUR * MICROS)
        return (
            self._arrivals()
            .select("origin_id", "ts", delivery_end.alias("judged_at"))
            .writeStream.foreachBatch(self._judge)
        )

    def _judge(self, lookups: DataFrame, batch_id: int) -> None:
        if self._status.notes().get("batch") == batch_id:
            return
        with Workspace(lookups.sparkSession) as workspace:
            latest_ts = F.max(
                F.when(F.col("ts") < F.col("judged_at"), F.col("ts"))
            ).alias("ts")
            # Keep lookups with no matching device, since their delivery still triggers an evaluation of all known devices.
            routed = (
                lookups.groupBy("origin_id", "judged_at")
                .agg(latest_ts)
                .join(self._devices, "origin_id", "left")
            )
            activity = workspace.save(
                routed.groupBy(*ROUTE_COLUMNS, "judged_at").agg(
                    F.max("ts").alias("last_ts")
                ),
                "heard",
            )
            statuses = workspace.save(self._verdicts(activity), "verdicts")
            status_columns = statuses.columns[:-2]
            self._changes.append(
                statuses.filter("is_change").select(*status_columns), batch_id
            )
            self._status.update(
                statuses.filter("is_last").select(*status_columns), batch=batch_id
            )

    def _verdicts(self, activity: DataFrame) -> DataFrame:
        """Return the status of each device before this micro-batch and after each delivery in it."""
        history = activity.unionByName(
            self._status.read(), allowMissingColumns=True
        ).dropna(subset=[*ROUTE_COLUMNS, "last_ts"])
        delivery_ends = F.explode(
            activity.agg(F.collect_set("judged_at")).scalar()
        ).alias("judged_at")
        timeline = history.unionByName(
            history.select(*ROUTE_COLUMNS)
            .distinct()
            .select(*ROUTE_COLUMNS, delivery_ends),
            allowMissingColumns=True,
        )
        device_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("judged_at")
        statuses = timeline.groupBy(*ROUTE_COLUMNS, "judged_at").agg(
            F.max(F.max("last_ts")).over(device_window).alias("last_ts"),
            F.max("silent").alias("noted"),
        )
        # A status carried over from an earlier micro-batch is already recorded, so it must not count as a change.
        was_inactive = F.coalesce(
            "noted", F.lag("silent", default=False).over(device_window)
        )
        return statuses.withColumn("silent", self._is_silent()).select(
            *history.columns,
            (F.col("silent") != was_inactive).alias("is_change"),
            F.lead("judged_at").over(device_window).isNull().alias("is_last"),
        )

    def _is_silent(self) -> Column:
        return (
            F.zeroifnull(micros_between(F.col("last_ts"), F.col("judged_at")))
            > self._longer_than * MICROS
        )
