"""Parse numeric ids from strings in identity exports, tenant maps and text logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_org_id(org_id: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if malformed or out of range."""
    return F.when(org_id.rlike(r"\A[+-]?[0-9]+\z"), org_id.try_cast("int"))


def org_key(org_id: Column) -> Column:
    """Return the organisation key used for routing and metrics. Unparseable ids all map to 0."""
    return F.coalesce(parse_org_id(org_id), F.lit(0))


def origin_number(origin_id: Column) -> Column:
    """Parse an origin id as a 64-bit integer; null if invalid. Surrounding ASCII whitespace is allowed."""
    return F.when(
        origin_id.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), origin_id.try_cast("bigint")
    )
