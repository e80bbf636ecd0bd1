"""Monitoring metrics for a run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.lines import (
    MAX_LINES_PER_FILE,
    format_delivery_line,
    utf16_length,
)
from dnsferry.operators.routing import ROUTE_COLUMNS

# Dashboards and alerts depend on these metric names.
FAILED_EVENTS = "failed.events.count"
RAW_EVENTS = "processed.events.count"
AGGREGATED_EVENTS = "processed.agg_events.count"
DELIVERED_SIZE = "processed.events.sizeMB"
DURATION = "processed.e2e.sec"
RUN_FAILURES = "failures.count"

SCOPE_ALL = "all"
_MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class MetricTags:
    """Tags that identify a metric's source. `prefix` is prepended to the metric name, separated by a dot."""

    cluster: str | None = None
    service: str | None = None
    source: str | None = None
    prefix: str | None = None

    def apply(self, metrics: DataFrame) -> DataFrame:
        tags = {
            "cluster_name": self.cluster,
            "service_name": self.service,
            "source_name": self.source,
        }
        columns = {name: F.lit(value).cast("string") for name, value in tags.items()}
        if self.prefix:
            columns["metric_name"] = F.concat(F.lit(f"{self.prefix}."), "metric_name")
        return metrics.withColumns(columns)


def compute_org_metrics(outcomes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute four metrics per organisation: failed events, raw events, aggregated events and delivered size.

    The size is the UTF-16 text size in whole MiB, including the newlines between lines, assuming files are filled
    to the line limit.
    """
    is_valid = F.col("reason").isNull()
    group_keys = [*within, "org_key", *ROUTE_COLUMNS]
    totals = outcomes.groupBy(*group_keys).agg(
        F.count("reason").alias("failures"),
        F.count_if(is_valid).alias("lines"),
        F.sum(F.when(is_valid, F.col("event_count")).otherwise(0)).alias("lookups"),
        F.sum(
            F.when(is_valid, utf16_length(format_delivery_line())).otherwise(0)
        ).alias("code_units"),
    )
    newline_count = F.col("lines") - F.ceil(F.col("lines") / MAX_LINES_PER_FILE)
    metric_values = {
        FAILED_EVENTS: F.col("failures"),
        RAW_EVENTS: F.col("lookups"),
        AGGREGATED_EVENTS: F.col("lines"),
        DELIVERED_SIZE: F.floor(2 * (F.col("code_units") + newline_count) / _MEBIBYTE),
    }
    map_args = [
        arg
        for name, value in metric_values.items()
        for arg in (F.lit(name), value.cast("double"))
    ]
    metrics = totals.select(
        *group_keys,
        F.explode(F.create_map(*map_args)).alias("metric_name", "metric_value"),
    )
    return metrics.select(
        *within, "org_key", "metric_name", *ROUTE_COLUMNS, "metric_value"
    )


def build_service_metric(spark: SparkSession, name: str, value: float) -> DataFrame:
    """Build a single service-wide metric row with the same schema as `compute_org_metrics`."""
    return spark.range(1, numPartitions=1).select(
        F.lit(None).cast("int").alias("org_key"),
        F.lit(name).alias("metric_name"),
        *(F.lit(SCOPE_ALL).alias(column) for column in ROUTE_COLUMNS),
        F.lit(float(value)).alias("metric_value"),
    )
