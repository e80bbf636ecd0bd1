"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from dnsferry.reports import queries, sketches
from tests.support import timestamp_at, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_tables, sample_root) -> str:
    return awkward_tables if request.param == "awkward" else str(sample_root / "sf0.1")


def test_tenant_distinct_counts_are_within_error_bounds(spark, folder):
    sql = """
        SELECT tenant_id, coalesce(delivery_day::VARCHAR, 'all'),
            count(*), count(DISTINCT host), count(DISTINCT client_ip)
        FROM ${tenant_lookups} GROUP BY tenant_id, ROLLUP (delivery_day)
    """
    estimates = collect_sorted_rows(queries.approx_tenant_reach(spark, folder))
    for estimated, exact in zip(estimates, sorted(run_sql(folder, sql)), strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    sql = """
        SELECT delivery_day, host, count(*), sum(count(*)) OVER (PARTITION BY delivery_day)
        FROM ${described_lookups} WHERE host IS NOT NULL GROUP BY delivery_day, host
    """
    estimates = {
        (day, host): counts
        for day, host, *counts in collect_sorted_rows(
            queries.approx_heavy_domains(spark, folder)
        )
    }
    for day, host, lookup_count, daily_total in run_sql(folder, sql):
        if (day, host) in estimates:
            assert lookup_count >= 0.001 * daily_total
            assert estimates.pop((day, host)) == [
                pytest.approx(lookup_count, abs=0.001 * daily_total),
                daily_total,
            ]
        else:
            assert lookup_count < 0.002 * daily_total
    assert not estimates


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    qname = (
        F.when(bucket < 20, "heavy.test")
        .when(bucket < 29, "light.test")
        .otherwise(F.col("id").cast("string"))
    )
    logs = spark.range(600_000).select(
        qname.alias("qname"), F.lit(timestamp_at()).alias("batch_hour")
    )
    assert collect_sorted_rows(
        sketches.find_heavy_hitter_hosts(logs), "host", "lookups"
    ) == [("heavy.test", pytest.approx(1200, abs=600))]


def test_delivery_lag_quantiles_are_within_error_bounds(spark, folder):
    sql = """
        SELECT resolver, ${delivery_day}, list(floor((epoch_us(batch_hour) - epoch_us(ts)) / 1e6)::BIGINT + 3600)
        FROM dns_logs WHERE ts IS NOT NULL GROUP BY ALL
    """
    lags_by_group = {
        (resolver, day): sorted(lags) for resolver, day, lags in run_sql(folder, sql)
    }
    for resolver, day, lookup_count, *estimates, max_lag in collect_sorted_rows(
        queries.approx_delivery_lag(spark, folder)
    ):
        lags = lags_by_group.pop((resolver, day))
        assert (lookup_count, max_lag) == (len(lags), lags[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                estimate
                in lags[
                    max(floor((quantile - 0.002) * lookup_count), 1)
                    - 1 : ceil((quantile + 0.002) * lookup_count)
                ]
            )
    assert not lags_by_group
