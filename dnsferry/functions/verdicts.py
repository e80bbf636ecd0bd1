"""Derive block and threat verdicts from the resolver's `handling` value for a lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Handling values that always count as a block.
BLOCKING_HANDLINGS = (
    "blocked",
    "botnet",
    "domaintagging",
    "malware",
    "nxdomain",
    "phish",
    "refused",
    "security",
)
# Handling values that flag the domain itself as malicious.
THREAT_HANDLINGS = ("botnet", "malware", "phish", "security")
# Handling values that forward a lookup to the proxy, and the only category that the proxy blocks.
PROXY_HANDLINGS = ("url-proxy", "url-proxy-https")
PROXY_BLOCKED_CATEGORY = 151


def is_proxied(handling: Column) -> Column:
    """Check whether a lookup is proxied, so that its categories determine the verdict; null if `handling` is null."""
    return handling.isin(*PROXY_HANDLINGS)


def is_threat(handling: Column) -> Column:
    """Check whether `handling` flags the domain as malicious; never null."""
    return F.coalesce(handling.isin(*THREAT_HANDLINGS), F.lit(False))


def has_blocked_category(categories: Column) -> Column:
    """Check whether an array contains the category that the proxy blocks; null only if the array is null."""
    return F.array_position(categories, PROXY_BLOCKED_CATEGORY) > 0


def blocked_flag(handling: Column, in_blocked_category: Column) -> Column:
    """Return 1 for a blocked lookup and 0 otherwise; null for a proxied lookup with unknown categories."""
    return (
        F.when(handling.isin(*BLOCKING_HANDLINGS), 1)
        .when(is_proxied(handling), in_blocked_category.cast("int"))
        .otherwise(0)
    )


def lookup_verdict() -> Column:
    """Compute `blocked_flag` from the `handling` and `categories` columns."""
    return blocked_flag(F.col("handling"), has_blocked_category(F.col("categories")))


def is_blocked() -> Column:
    """Check whether `lookup_verdict` is 1; never null."""
    return lookup_verdict().eqNullSafe(1)
