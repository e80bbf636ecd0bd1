"""Live daily totals of processed and failed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dnsferry.functions.times import utc_day
from dnsferry.operators.events import outcomes_of
from dnsferry.operators.routing import ROUTE_COLUMNS
from dnsferry.sources.logs import LOOKUP_COLUMNS
from dnsferry.storage.files import DiscardCallback
from dnsferry.storage.standing import VersionedTable
from dnsferry.streaming.base import InboxStream

_SCHEMA = (
    "delivery_day date, org_key int, tenant_id string, device_id string, failed_rows bigint, "
    "delivered_rows bigint, event_count bigint, deliveries bigint, last_batch_hour timestamp"
)
_COUNT_COLUMNS = ("failed_rows", "delivered_rows", "event_count", "deliveries")


class OrgTotalsStream(InboxStream):
    """Maintains one row per organisation and delivery day, counting each delivery as a run of the main job.

    The table records the last applied batch ID, so a micro-batch replayed after a restart isn't counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        home_dir: str,
        recipients: DataFrame,
        discard: DiscardCallback | None = None,
    ):
        super().__init__(spark, inbox_dir, home_dir)
        self._recipients = recipients
        self._totals = VersionedTable(spark, self.home.path("totals"), _SCHEMA, discard)

    def results(self) -> DataFrame:
        return self._totals.read()

    def _writer(self) -> DataStreamWriter:
        lookups = self._arrivals().select(*LOOKUP_COLUMNS, "batch_hour")
        return lookups.writeStream.foreachBatch(self._add)

    def _add(self, lookups: DataFrame, batch_id: int) -> None:
        if self._totals.notes().get("batch") == batch_id:
            return
        by_delivery = outcomes_of(
            lookups, self._recipients, within=["batch_hour"]
        ).groupBy(
            utc_day(F.col("batch_hour")).alias("delivery_day"),
            "org_key",
            *ROUTE_COLUMNS,
            F.col("batch_hour").alias("last_batch_hour"),
        )
        delivery_totals = by_delivery.agg(
            F.count("reason").alias("failed_rows"),
            F.count("event_count").alias("delivered_rows"),
            F.coalesce(F.sum("event_count"), F.lit(0)).alias("event_count"),
            F.lit(1).alias("deliveries"),
        )
        by_day = delivery_totals.unionByName(self._totals.read()).groupBy(
            "delivery_day", "org_key", *ROUTE_COLUMNS
        )
        sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        self._totals.update(
            by_day.agg(*sums, F.max("last_batch_hour").alias("last_batch_hour")),
            batch=batch_id,
        )
