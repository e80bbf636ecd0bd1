"""Map origins to organisations, and organisations to the tenant and device that receive their logs.

These joins use no broadcast hints. Identity exports grow with the service, so Spark chooses the join strategy
from runtime statistics, and splits skewed partitions when it has to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.ids import org_key, parse_org_id, origin_number
from dnsferry.functions.lines import format_nullable

ROUTE_COLUMNS = ("tenant_id", "device_id")
UNKNOWN_TENANT = "unknown"


def drop_excluded_orgs(
    identities: DataFrame, excluded_orgs: DataFrame | None
) -> DataFrame:
    """Deduplicate identities and drop excluded organisations. Without an exclusion list, duplicates are kept too."""
    if excluded_orgs is None:
        return identities
    return identities.distinct().join(excluded_orgs, "org_id", "left_anti")


def join_tenant_map(identities: DataFrame, tenant_map: DataFrame) -> DataFrame:
    """Return each identity once per tenant map row whose `org_id` string matches exactly."""
    matches = identities.join(tenant_map.select("org_id"), "org_id")
    return matches.select("org_id", "origin_type_id", "origin_id", "label")


def resolve_org_routes(identities: DataFrame, tenant_map: DataFrame) -> DataFrame:
    """Return each distinct `org_id` string in an export with its key, route and identity row count."""
    orgs = identities.groupBy("org_id").agg(F.count("*").alias("identity_rows"))
    join_key = org_key(F.col("org_id")).alias("org_key")
    first_lines = tenant_map.groupBy(join_key).agg(_first_line().alias("first_line"))
    is_routed = F.col("first_line").isNotNull().alias("routed")
    return (
        orgs.select("*", join_key)
        .join(first_lines, "org_key", "left")
        .select(
            "org_id",
            "org_key",
            *_first_line_route_columns(),
            is_routed,
            "identity_rows",
        )
    )


def get_first_routes(tenant_map: DataFrame) -> DataFrame:
    """Return the route from the first tenant map line for each `org_key`."""
    first_lines = tenant_map.groupBy(
        parse_org_id(F.col("org_id")).alias("org_key")
    ).agg(_first_line().alias("first_line"))
    return first_lines.filter(F.col("org_key").isNotNull()).select(
        "org_key", *_first_line_route_columns()
    )


def matches_routes(routes: Sequence[Sequence[str]]) -> Column:
    """Return whether a row's (tenant_id, device_id) pair is in `routes`."""
    return F.array(*ROUTE_COLUMNS).isin([F.lit(list(route)) for route in routes])


def recipients(identities: DataFrame, tenant_map: DataFrame) -> DataFrame:
    """Return the `join_tenant_map` identities that can match a lookup, with `origin_number`, `org_key` and the route.

    Routes are joined here, on the small side, so that the logs need only one join.
    """
    routes = (
        tenant_map.withColumn("org_key", org_key(F.col("org_id")))
        .withColumn("first_line", _first_line().over(Window.partitionBy("org_key")))
        .select("org_id", "org_key", *_first_line_route_columns())
    )
    parsed_identities = identities.withColumn(
        "origin_number", origin_number(F.col("origin_id"))
    )
    return parsed_identities.filter(F.col("origin_number").isNotNull()).join(
        routes, "org_id"
    )


def map_origins_to_devices(identities: DataFrame, tenant_map: DataFrame) -> DataFrame:
    """Return one row per origin and route, where `copies` is the number of times each event is delivered there."""
    by_route = recipients(identities, tenant_map).groupBy(
        F.col("origin_number").alias("origin_id"), *ROUTE_COLUMNS
    )
    return by_route.agg(F.count("*").alias("copies"))


def origin_tenants(identities: DataFrame, tenant_map: DataFrame) -> DataFrame:
    """Return the distinct (origin_id, tenant_id) pairs, which reports use to count each lookup once per tenant."""
    return (
        recipients(identities, tenant_map)
        .select(F.col("origin_number").alias("origin_id"), "tenant_id")
        .distinct()
    )


def with_tenant_count(devices: DataFrame) -> DataFrame:
    """Add each origin's distinct tenant count to the output of `map_origins_to_devices`.

    The number of rows per origin is bounded by the size of the tenant map.
    """
    tenants = F.collect_set("tenant_id").over(Window.partitionBy("origin_id"))
    return devices.withColumn("tenant_count", F.size(tenants).cast("bigint"))


def get_known_origins(identities: DataFrame) -> DataFrame:
    """Return the distinct numeric origin ids in an export, as `origin_id`."""
    return (
        identities.select(origin_number(F.col("origin_id")).alias("origin_id"))
        .dropna()
        .distinct()
    )


def _first_line() -> Column:
    has_numeric_org_id = parse_org_id(F.col("org_id")).isNotNull()
    return F.min(F.when(has_numeric_org_id, F.struct("line_no", *ROUTE_COLUMNS)))


def _first_line_route_columns() -> list[Column]:
    line = F.col("first_line")
    tenant = F.when(line.isNull(), UNKNOWN_TENANT).otherwise(
        format_nullable(line["tenant_id"])
    )
    device = F.when(line.isNull(), F.col("org_key").cast("string")).otherwise(
        format_nullable(line["device_id"])
    )
    return [tenant.alias("tenant_id"), device.alias("device_id")]
