"""Transform raw lookups into outcomes: aggregate duplicates, join identities, then validate and normalise each event.

An outcome has `org_key`, `tenant_id`, `device_id` and `reason`. If the reason is null, the event is delivered
with `event_time`, `label`, `event_count`, `domain` and `blocked`. Otherwise those columns are null, and the
`raw` struct holds the original event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.domains import delivered_domain
from dnsferry.functions.lines import identity_label, line_fields
from dnsferry.functions.times import event_time_text
from dnsferry.functions.verdicts import blocked_flag
from dnsferry.operators.feeds import TYPED_FEED, Feed
from dnsferry.operators.routing import ROUTE_COLUMNS


@dataclass(frozen=True)
class LineFormat:
    """Output formatting options for events.

    `origin_labels` delivers origin ids instead of identity names. `twelve_hour` keeps the existing 12-hour
    format without AM or PM; disable it for tenants whose systems accept 24-hour times.
    """

    origin_labels: bool = False
    twelve_hour: bool = True

    def label(self) -> Column:
        if self.origin_labels:
            return F.col("origin_id")
        return identity_label(F.col("origin_type_id"), F.col("label"))


def aggregate_lookups(
    lookups: DataFrame,
    feed: Feed = TYPED_FEED,
    *,
    within: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per distinct lookup with its latest time and `qname_count`, which is 0 for a null `qname`.

    `within` adds grouping columns, so one pass can serve several runs. `also` adds aggregate expressions.
    Partial aggregation before the shuffle mitigates skew from hot names and origins.
    """
    latest_time = F.max(feed.time_column).alias(feed.time_column)
    return lookups.groupBy(*within, *feed.group_columns).agg(
        latest_time, F.count("qname").alias("qname_count"), *also
    )


def enrich(events: DataFrame, recipients: DataFrame) -> DataFrame:
    """Join aggregated events to every recipient of their origin. `origin_id` becomes the identity's string id."""
    return events.withColumnRenamed("origin_id", "origin_number").join(
        recipients, "origin_number"
    )


def normalize(
    enriched: DataFrame,
    feed: Feed = TYPED_FEED,
    style: LineFormat = LineFormat(),
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the outcome of each enriched event, passing through the `keep` columns."""
    output_columns = {
        "event_time": event_time_text(feed.time(), style.twelve_hour),
        "label": style.label(),
        "event_count": F.col("qname_count"),
        **_cleaned_columns(feed),
    }
    is_valid = F.col("reason").isNull()
    return enriched.withColumn("reason", feed.failure_reason()).select(
        *keep,
        "org_key",
        *ROUTE_COLUMNS,
        "reason",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in output_columns.items()
        ),
        F.when(~is_valid, F.struct(*feed.enriched_columns)).alias("raw"),
    )


def outcomes_of(
    lookups: DataFrame,
    recipients: DataFrame,
    feed: Feed = TYPED_FEED,
    style: LineFormat = LineFormat(),
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply `aggregate_lookups`, `enrich` and `normalize` in sequence."""
    return normalize(
        enrich(aggregate_lookups(lookups, feed, within=within), recipients),
        feed,
        style,
        keep=within,
    )


def merged_outcomes_of(
    lookups: DataFrame,
    recipients: DataFrame,
    feed: Feed = TYPED_FEED,
    style: LineFormat = LineFormat(),
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Like `outcomes_of`, but return one delivered event per device, label, domain and verdict.

    Names that normalise to the same domain are merged, and duplicate identities and tenant map rows do not
    inflate counts. If organisations share a device and a label, the event is attributed to the lowest `org_key`.
    """
    events = aggregate_lookups(lookups, feed, within=within)
    recipient_groups = recipients.groupBy(
        "origin_number", *ROUTE_COLUMNS, style.label().alias("label")
    )
    merged = (
        enrich(
            events.filter(feed.failure_reason().isNull()),
            recipient_groups.agg(F.min("org_key").alias("org_key")),
        )
        .withColumns(_cleaned_columns(feed))
        .groupBy(*within, *ROUTE_COLUMNS, "label", "domain", "blocked")
        .agg(
            F.min("org_key").alias("org_key"),
            event_time_text(F.max(feed.time()), style.twelve_hour).alias("event_time"),
            F.sum("qname_count").alias("event_count"),
        )
    )
    failures = enrich(events.filter(feed.failure_reason().isNotNull()), recipients)
    return normalize(failures, feed, style, keep=within).unionByName(
        merged, allowMissingColumns=True
    )


def select_delivered(
    outcomes: DataFrame, *, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Select the key, route and eight line fields of delivered events, between the `before` and `after` columns."""
    return outcomes.filter(F.col("reason").isNull()).select(
        *before, "org_key", *ROUTE_COLUMNS, *line_fields(), *after
    )


def select_failed(outcomes: DataFrame, *, before: Sequence[str] = ()) -> DataFrame:
    """Select the key, route, reason and original enriched columns of failed events."""
    return outcomes.filter(F.col("reason").isNotNull()).select(
        *before, "org_key", *ROUTE_COLUMNS, "reason", "raw.*"
    )


def _cleaned_columns(feed: Feed) -> dict[str, Column]:
    return {
        "domain": delivered_domain(F.col("qname")),
        "blocked": blocked_flag(F.col("handling"), feed.in_blocked_category()),
    }
