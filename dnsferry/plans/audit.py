"""Reconcile delivered files with the metrics published by their runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.operators.metrics import AGGREGATED_EVENTS, RAW_EVENTS
from dnsferry.operators.readback import parse_records
from dnsferry.operators.routing import ROUTE_COLUMNS
from dnsferry.storage.deliveries import DeliveryStore


def read_delivered_records(store: DeliveryStore, day: date | None = None) -> DataFrame:
    """Parse a store's gzip files into typed events, optionally for a single day."""
    return parse_records(store.lines(day=day, line_end="\n"))


def audit(store: DeliveryStore, day: date) -> DataFrame:
    """Reconcile each of a day's output folders with the published metrics used for billing.

    `agrees` is false where files were lost, duplicated or corrupted after their run finished.
    """
    stored_counts = (
        read_delivered_records(store, day)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("count_in").alias("stored_rows"),
            F.sum("count_in").alias("stored_events"),
            F.count("unreadable").alias("unreadable_rows"),
        )
    )
    org_metrics = store.metrics(day).filter(F.col("org_key").isNotNull())
    reported_counts = org_metrics.groupBy(*ROUTE_COLUMNS).agg(
        _sum_metric(AGGREGATED_EVENTS).alias("reported_rows"),
        _sum_metric(RAW_EVENTS).alias("reported_events"),
    )
    counts_match = (
        (F.col("stored_rows") == F.col("reported_rows"))
        & (F.col("stored_events") == F.col("reported_events"))
        & (F.col("unreadable_rows") == 0)
    )
    return (
        reported_counts.join(stored_counts, list(ROUTE_COLUMNS), "full")
        .fillna(0)
        .withColumn("agrees", counts_match)
    )


def _sum_metric(metric_name: str) -> Column:
    """Sum a metric's values, ignoring any prefix on its published name."""
    return F.sum(
        F.when(
            F.col("metric_name").endswith(metric_name),
            F.col("metric_value").cast("bigint"),
        )
    )
