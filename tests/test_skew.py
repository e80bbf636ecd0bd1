"""Tests for hot key detection and for salted joins, which must match a regular join."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dnsferry.operators.skew import salted_join
from dnsferry.sources.inbox import find_hot_origins
from tests.support import deliver_batch, lookup, collect_sorted_rows, settings

_LARGE_STREAM_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_salted_join_distributes_hot_key_without_adaptive_execution(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2900 THEN 1 WHEN id < 2990 THEN id % 5 END AS key"
    )
    owners_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd') AS owners(key, owner)"
    )
    with settings(spark, _LARGE_STREAM_CONF):
        joined_df = salted_join(skewed_df, owners_df, "key", [1, 404], F.col("id"))
        actual_rows = collect_sorted_rows(
            joined_df.withColumn("task", F.spark_partition_id())
        )
        assert [row[:-1] for row in actual_rows] == collect_sorted_rows(
            skewed_df.join(owners_df, "key")
        )
    assert max(Counter(row[-1] for row in actual_rows).values()) < len(actual_rows) / 2


def test_find_hot_origins_uses_latest_batch(spark, site):
    assert find_hot_origins(spark, str(site.logs)) == []
    deliver_batch(site.logs, 0, *[lookup(origin_id=9)] * 5)
    deliver_batch(
        site.logs,
        1,
        *(lookup(origin_id=origin) for origin in (1, 2, 3, 3, None, None, None)),
    )
    assert find_hot_origins(spark, str(site.logs), count=2) == [3, 1]
