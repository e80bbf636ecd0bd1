"""Approximate aggregations using bounded-size sketches, which are built map-side and then merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.domains import host_name
from dnsferry.functions.times import HOUR, micros_between, utc_day
from dnsferry.operators.metrics import SCOPE_ALL
from dnsferry.operators.names import with_hosts

# 2^14 registers take about 8 kB and have a standard error of 0.8%.
_HLL_LG_REGISTERS = 14
# This many counters keep the count error below 0.03% of all rows.
_MAX_TRACKED_HOSTS = 10_000
# This size keeps the quantile rank error below 0.04% of all rows.
_QUANTILE_SKETCH_SIZE = 8_192
# Each scan task builds a sketch. Merge them in this many buckets first, so that no single task merges them all.
_MERGE_PARTITIONS = 256


def build_daily_reach_sketches(logs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count lookups and build HyperLogLog sketches of hosts and client IPs per tenant and delivery day.

    Save the result so that `estimate_reach` can cover any date range without rescanning the logs.
    """
    lookups = logs.join(tenants, "origin_id").withColumn(
        "host", host_name(F.col("qname"))
    )
    return lookups.groupBy(
        "tenant_id", utc_day(F.col("batch_hour")).alias("delivery_day")
    ).agg(
        F.count("*").alias("lookups"),
        F.hll_sketch_agg("host", _HLL_LG_REGISTERS).alias("hosts"),
        # HLL sketches ignore empty strings, so append a character to count them like any other value.
        F.hll_sketch_agg(F.concat("client_ip", F.lit(".")), _HLL_LG_REGISTERS).alias(
            "client_ips"
        ),
    )


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each tenant's distinct hosts and client IPs, per day and across all days in `daily_sketches`."""
    periods = F.explode(F.array(F.col("delivery_day").cast("string"), F.lit(SCOPE_ALL)))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("tenant_id", "period")
        .agg(
            F.sum("lookups").alias("lookups"),
            _merged_estimate("hosts"),
            _merged_estimate("client_ips"),
        )
    )


def find_heavy_hitter_hosts(logs: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find hosts whose estimated share of a day's lookups is at least `min_share`, in one pass and bounded memory.

    With the default, every host with at least 0.2% of the day's lookups is reported and none with less than 0.1%.
    """
    top_k = min(int(2 / min_share), _MAX_TRACKED_HOSTS)
    lookups = _with_partition_keys(with_hosts(logs))
    partial_sketches = lookups.groupBy("delivery_day", "part").agg(
        F.expr(f"approx_top_k_accumulate(host, {_MAX_TRACKED_HOSTS})").alias("sketch"),
        F.count("*").alias("lookups"),
    )
    daily_top_k = partial_sketches.groupBy("delivery_day").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_HOSTS}), {top_k})"
        ).alias("leaders"),
        F.sum("lookups").alias("day_lookups"),
    )
    hosts = daily_top_k.select(
        "delivery_day", F.inline("leaders").alias("host", "lookups"), "day_lookups"
    )
    return hosts.filter(F.col("lookups") >= min_share * F.col("day_lookups"))


def estimate_delivery_lag(logs: DataFrame) -> DataFrame:
    """Estimate lag quantiles per resolver and day, in whole seconds from a lookup to the end of its batch hour."""
    since_lookup = F.timestamp_micros(micros_between(F.col("ts"), F.col("batch_hour")))
    lags = logs.filter(F.col("ts").isNotNull()).withColumn(
        "lag", F.unix_seconds(since_lookup) + HOUR
    )
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    partial_sketches = (
        _with_partition_keys(lags)
        .groupBy("resolver", "delivery_day", "part")
        .agg(
            F.count("*").alias("lookups"),
            F.kll_sketch_agg_bigint("lag", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("lag").alias("max_lag"),
        )
    )
    merged_sketch = F.expr(f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})")
    totals = partial_sketches.groupBy("resolver", "delivery_day").agg(
        F.sum("lookups").alias("lookups"),
        F.kll_sketch_get_quantile_bigint(
            merged_sketch, F.lit(list(probabilities.values()))
        ).alias("quantiles"),
        F.max("max_lag").alias("max_lag"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return totals.select("resolver", "delivery_day", "lookups", *quantiles, "max_lag")


def _with_partition_keys(logs: DataFrame) -> DataFrame:
    merge_bucket = F.spark_partition_id() % _MERGE_PARTITIONS
    return logs.withColumns(
        {"delivery_day": utc_day(F.col("batch_hour")), "part": merge_bucket}
    )


def _merged_estimate(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column)).alias(sketch_column)
