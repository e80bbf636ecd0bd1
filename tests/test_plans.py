"""Tests for physical plan properties that matter at scale but go unnoticed on small inputs."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.operators import events, skew
from dnsferry.reports import queries as reports
from dnsferry.sources.tables import Tables
from tests.support import collect_sorted_rows, settings

# These settings make Spark plan a few thousand rows as it would a large input.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(60_000, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


def test_skew_join_splits_hot_key(spark, lopsided):
    key_counts = lopsided.groupBy("key").count()
    with settings(spark, LARGE_DATA_CONF):
        assert max_partition_fraction(lopsided.join(key_counts, "key")) > 0.33
        assert max_partition_fraction(skew.skew_join(lopsided, key_counts, "key")) < 0.1


def test_large_output_partition_is_split_across_tasks(spark, lopsided):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            max_partition_fraction(skew.repartition_by_folder(lopsided, ["key"])) < 0.1
        )


def test_hot_key_pairs_are_generated_once_across_tiles(spark):
    df = spark.range(40).select((F.col("id") < 30).alias("key"), "id")
    pairs = collect_sorted_rows(
        skew.generate_pairs_by_key(df, ["key"], tile_size=4).select(
            "one.id", F.col("other.id").alias("other")
        )
    )
    assert pairs == [*combinations(range(30), 2), *combinations(range(30, 40), 2)]


def test_main_job_reads_five_columns_and_shuffles_logs_once(
    spark, sample_tables, capsys
):
    tables = Tables(spark, sample_tables)
    plan = get_query_plan(
        events.outcomes_of(tables["dns_logs"], tables.recipients()), capsys
    )
    assert (
        "struct<ts:timestamp,handling:string,categories:array<int>,qname:string,origin_id:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(origin_id)]" in plan
    assert "BroadcastHashJoin Inner BuildRight" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_large_identities_table_is_not_broadcast(spark, sample_tables, capsys):
    tables = Tables(spark, sample_tables)
    with settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in get_query_plan(
            events.outcomes_of(tables["dns_logs"], tables.recipients()), capsys
        )


@pytest.mark.parametrize(
    "report", [reports.top_domains_per_tenant, reports.top_blocked_identities]
)
def test_top_n_reports_apply_partial_limit_before_shuffle(
    spark, sample_tables, capsys, report
):
    assert "row_number(), 10, Partial" in get_query_plan(
        report(spark, sample_tables), capsys
    )
