"""Input data quality checks and lookup count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.ids import parse_org_id, origin_number
from dnsferry.functions.lines import has_line_break
from dnsferry.functions.masks import highest_decoded_bit, is_hex, set_bits
from dnsferry.functions.times import HOUR, MICROS, micros_between, utc_day
from dnsferry.functions.verdicts import PROXY_BLOCKED_CATEGORY, is_blocked, is_proxied
from dnsferry.operators.feeds import TEXT_FEED, TYPED_FEED
from dnsferry.operators.origins import TYPES_BY_GRANULARITY
from dnsferry.operators.routing import ROUTE_COLUMNS, get_known_origins
from dnsferry.operators.skew import repartition_by_entry_count, skew_join
from dnsferry.sources.logs import split_log_lines


def find_tenant_map_problems(tenant_map: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row per line and problem that would fail a run, duplicate or misroute logs, or route nothing."""
    org_number = F.col("number")
    first_line = F.col("first")
    device_window = Window.partitionBy(*ROUTE_COLUMNS)
    exported_orgs = identities.select(
        "org_id", F.lit(True).alias("exported")
    ).distinct()
    lines = (
        tenant_map.withColumn("number", parse_org_id(F.col("org_id")))
        .withColumn(
            "first",
            F.min_by(F.struct("line_no", *ROUTE_COLUMNS), "line_no").over(
                Window.partitionBy(org_number)
            ),
        )
        .withColumn(
            "shared",
            F.min(org_number).over(device_window)
            != F.max(org_number).over(device_window),
        )
        .join(exported_orgs, "org_id", "left")
    )
    has_route = F.col("tenant_id").isNotNull() & F.col("device_id").isNotNull()
    same_route = first_line["tenant_id"].eqNullSafe(F.col("tenant_id")) & first_line[
        "device_id"
    ].eqNullSafe(F.col("device_id"))
    problems = {
        "bad_org_id": org_number.isNull(),
        "repeated_org": org_number.isNotNull()
        & (F.col("line_no") > first_line["line_no"]),
        "conflicting_route": org_number.isNotNull() & ~same_route,
        "missing_route": ~has_route,
        "shared_device": org_number.isNotNull() & has_route & F.col("shared"),
        "no_identities": F.col("exported").isNull(),
    }
    return lines.select("line_no", _explode_problems(problems), "org_id")


def find_identity_problems(identities: DataFrame) -> DataFrame:
    """Return one row per distinct identity and problem that would drop, duplicate, mislabel or misroute events."""
    columns = ["org_id", "origin_id", "label", "origin_type_id"]
    deduplicated = identities.groupBy(*columns).agg(F.count("*").alias("copies"))
    deduplicated = deduplicated.withColumn("number", origin_number(F.col("origin_id")))
    org_conflicts = deduplicated.groupBy("number").agg(
        (F.min("org_id") != F.max("org_id")).alias("several_orgs")
    )
    label = F.col("label")
    origin_type = F.col("origin_type_id")
    problems = {
        "bad_org_id": parse_org_id(F.col("org_id")).isNull(),
        "bad_origin_id": F.col("number").isNull(),
        "unknown_type": origin_type.isNull()
        | ~origin_type.isin([str(type_id) for type_id in TYPES_BY_GRANULARITY]),
        "no_label": label.isNull(),
        "unsafe_label": label.contains(",") | has_line_break(label),
        "repeated_row": F.col("copies") > 1,
        "several_orgs": F.col("several_orgs"),
    }
    joined = skew_join(
        deduplicated, org_conflicts.filter("several_orgs"), "number", "left"
    )
    return joined.select(*columns, _explode_problems(problems), "copies")


def count_lookups_by_outcome(
    logs: DataFrame, identities: DataFrame, tenant_map: DataFrame
) -> DataFrame:
    """Count each day's raw lookups by their outcome in a single run over all logs.

    `copies` counts a lookup once per match, which shows how much join fan-out inflates the delivered totals.
    """
    lines_per_org = tenant_map.groupBy("org_id").agg(F.count("*").alias("lines"))
    match_counts = (
        identities.join(lines_per_org, "org_id", "left")
        .groupBy(origin_number(F.col("origin_id")).alias("origin_id"))
        .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("matches"))
    )
    groups_by_day = (
        logs.groupBy(
            *TYPED_FEED.group_columns,
            utc_day(F.col("batch_hour")).alias("delivery_day"),
        )
        .agg(F.max("ts").alias("ts"), F.count("*").alias("lookups"))
        .withColumn(
            "ts", F.max("ts").over(Window.partitionBy(*TYPED_FEED.group_columns))
        )
    )
    outcome = (
        F.when(F.col("origin_id").isNull(), "no_origin")
        .when(F.col("matches").isNull(), "no_identity")
        .when(F.col("matches") == 0, "not_subscribed")
        .when(F.col("fails"), "failed")
        .otherwise("delivered")
    )
    by_origin = groups_by_day.groupBy(
        "origin_id",
        "delivery_day",
        TYPED_FEED.failure_reason().isNotNull().alias("fails"),
    )
    joined = skew_join(
        by_origin.agg(F.sum("lookups").alias("lookups")),
        match_counts,
        "origin_id",
        "left",
    )
    return joined.groupBy("delivery_day", outcome.alias("fate")).agg(
        F.sum("lookups").alias("lookups"),
        F.sum(F.col("lookups") * F.coalesce("matches", F.lit(0))).alias("copies"),
    )


def find_origins_without_identity(
    logs: DataFrame, identities: DataFrame, next_identities: DataFrame
) -> DataFrame:
    """Find origins that send lookups but are missing from the export, and flag those in the next export.

    Lookups and both exports are unioned and aggregated together, so that no task holds a whole export.
    """
    lookups = logs.filter(F.col("origin_id").isNotNull()).select(
        "origin_id", "ts", is_blocked().alias("blocked")
    )
    combined = lookups.withColumn("sent", F.lit(True))
    for name, export in (("current", identities), ("next", next_identities)):
        combined = combined.unionByName(
            get_known_origins(export).withColumn(name, F.lit(True)),
            allowMissingColumns=True,
        )
    origins = combined.groupBy("origin_id").agg(
        F.count("sent").alias("lookups"),
        F.count_if("blocked").alias("blocked_lookups"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.count("next") > 0).alias("in_next_export"),
        F.count("current").alias("identities"),
    )
    return origins.filter((F.col("lookups") > 0) & (F.col("identities") == 0)).drop(
        "identities"
    )


def compute_batch_quality(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count rows, duplicates, invalid fields and late-arriving rows in each hourly batch of both feeds."""
    typed_logs = _count_duplicates(logs).withColumn(
        "has_categories", F.col("categories").isNotNull()
    )
    parsed_lines = split_log_lines(_count_duplicates(lines))
    text_logs = parsed_lines.withColumns(
        {"ts": TEXT_FEED.time(), "has_categories": is_hex(F.col("mask"))}
    )
    return _aggregate_quality_metrics(typed_logs, "parquet").unionByName(
        _aggregate_quality_metrics(text_logs, "text")
    )


def compute_mask_loss(lines: DataFrame) -> DataFrame:
    """Count how often each category is set in a bitmask but lost in decoding, and the blocked verdicts lost with it."""
    mask, category = F.col("mask"), F.col("category")
    mask_counts = (
        split_log_lines(lines)
        .groupBy("mask")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_proxied(F.col("handling"))).alias("proxied"),
        )
    )
    category_bits = mask_counts.select("*", F.explode(set_bits(mask)).alias("category"))
    is_lost = category > highest_decoded_bit(mask)
    totals = category_bits.groupBy("category").agg(
        F.sum("lines").alias("lines_set"),
        _sum_if(is_lost, "lines").alias("lines_lost"),
        _sum_if((category == PROXY_BLOCKED_CATEGORY) & is_lost, "proxied").alias(
            "verdicts_lost"
        ),
    )
    lost_share = (F.col("lines_lost") / F.col("lines_set")).alias("lost_share")
    return totals.select(
        "category", "lines_set", "lines_lost", lost_share, "verdicts_lost"
    )


def _explode_problems(problems: Mapping[str, Column]) -> Column:
    problem_names = F.array(
        *(F.when(condition, name) for name, condition in problems.items())
    )
    return F.explode(F.array_compact(problem_names)).alias("problem")


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row.

    Repartition first: nearly all rows are unique, so map-side aggregation would only hold each input split in memory.
    """
    repartitioned = repartition_by_entry_count(df, df.count(), *df.columns)
    return repartitioned.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _aggregate_quality_metrics(distinct_rows: DataFrame, log_format: str) -> DataFrame:
    problems = {
        "bad_time": F.col("ts").isNull(),
        "bad_origin": F.col("origin_id").isNull(),
        "bad_qname": F.col("qname").isNull(),
        "bad_categories": ~F.col("has_categories"),
        "late_rows": micros_between(F.col("ts"), F.col("batch_hour")) > HOUR * MICROS,
    }
    metrics = distinct_rows.groupBy("batch_hour").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *(
            _sum_if(condition, "copies").alias(name)
            for name, condition in problems.items()
        ),
    )
    return metrics.select(F.lit(log_format).alias("log_format"), "*")
