"""Feed-specific handling of timestamps, categories and validation for the two log feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.masks import is_hex, mask_categories, mask_has_category
from dnsferry.functions.times import parse_tai64n
from dnsferry.functions.verdicts import (
    PROXY_BLOCKED_CATEGORY,
    is_proxied,
    has_blocked_category,
)
from dnsferry.sources.logs import split_log_lines


class Feed(ABC):
    """Defines how to interpret a feed's rows. Both feeds also have `handling`, `qname` and `origin_id`."""

    time_column: str
    category_column: str

    @property
    def group_columns(self) -> list[str]:
        """The grouping key that identifies duplicate lookups."""
        return ["handling", self.category_column, "qname", "origin_id"]

    @property
    def enriched_columns(self) -> list[str]:
        """The columns of an aggregated event joined to its identity."""
        event_columns = [self.time_column, "handling", self.category_column, "qname"]
        return [
            *event_columns,
            "org_id",
            "origin_type_id",
            "origin_id",
            "label",
            "qname_count",
        ]

    @abstractmethod
    def time(self) -> Column:
        """Return the event time as a timestamp."""

    @abstractmethod
    def in_blocked_category(self) -> Column:
        """Return whether the event has the category that the proxy blocks."""

    @abstractmethod
    def failure_reason(self) -> Column:
        """Return the reason the event can't be normalised, or null if it is valid."""


class TypedFeed(Feed):
    """Lookups with a timestamp and an array of categories."""

    time_column = "ts"
    category_column = "categories"

    def time(self) -> Column:
        return F.col("ts")

    def in_blocked_category(self) -> Column:
        return has_blocked_category(F.col("categories"))

    def failure_reason(self) -> Column:
        return (
            F.when(F.col("ts").isNull(), "no_time")
            .when(F.col("qname").isNull(), "no_qname")
            .when(
                F.col("categories").isNull() & is_proxied(F.col("handling")),
                "no_categories",
            )
        )


class TextFeed(Feed):
    """Lookups with a TAI64N timestamp and a hex mask, which are decoded only after duplicates are aggregated."""

    time_column = "stamp"
    category_column = "mask"

    def time(self) -> Column:
        return parse_tai64n(F.col("stamp"))

    def in_blocked_category(self) -> Column:
        return mask_has_category(F.col("mask"), PROXY_BLOCKED_CATEGORY)

    def failure_reason(self) -> Column:
        return (
            F.when(~is_hex(F.col("mask")), "bad_mask")
            .when(self.time().isNull(), "bad_stamp")
            .when(F.col("qname").isNull(), "no_qname")
        )


TYPED_FEED = TypedFeed()
TEXT_FEED = TextFeed()


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse text lines into the typed feed's schema, adding a `reason` that is null if the whole line is valid."""
    origin_failure_reason = F.when(F.col("origin_id").isNull(), "bad_origin")
    parsed_columns = {
        "ts": TEXT_FEED.time(),
        "categories": mask_categories(F.col("mask")),
        "reason": F.coalesce(TEXT_FEED.failure_reason(), origin_failure_reason),
    }
    return split_log_lines(lines).withColumns(parsed_columns).drop("stamp", "mask")
