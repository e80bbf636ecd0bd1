"""Helpers that keep joins and writes parallel on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Write cost after `repartition_by_folder` scales with file count rather than bytes, so don't coalesce small partitions.
FOLDER_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_ENTRIES_PER_TASK = 500_000


def skew_join(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a summary that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a
    shuffle. The aggregate is already partitioned by the key and isn't shuffled again, so a hot key would end up in
    one task. Rebalancing the summary, which is the smaller side, restores the split. If the summary is small
    enough, it is broadcast as usual.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def salted_join(
    rows: DataFrame, summary: DataFrame, key: str, hot_keys: Sequence, salt_by: Column
) -> DataFrame:
    """Perform a salted inner join for streaming queries, where AQE can't split a hot key.

    Rows with `hot_keys` are distributed across the shuffle partitions by a hash of `salt_by`, and only the matching
    `summary` rows are replicated. The result equals a plain join for any choice of `hot_keys`.
    """
    if not hot_keys:
        return rows.join(summary, key)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.col(key).isin(list(hot_keys)), num_partitions).otherwise(1)
    replicated = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
        .join(replicated, [key, "_salt"])
        .drop("_salt")
    )


def repartition_by_folder(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Rebalance by the output partition columns, so each folder gets few files and no task is oversized."""
    return rows.hint("rebalance", *partition_columns)


def generate_pairs_by_key(
    members: DataFrame, key: Sequence[str], tile_size: int = 1000
) -> DataFrame:
    """Self-join on `key`, returning the key and each pair's remaining columns as the structs `one` and `other`.

    Each pair appears once, with `one` < `other`. Hot keys are split into tiles to distribute them across tasks.
    A filter on the result is pushed into the join condition, so only matching pairs are materialised.
    """
    key_counts = members.groupBy(*key).count().filter(F.col("count") > 1)
    payload = F.struct(*(name for name in members.columns if name not in key))
    tiled = skew_join(
        members,
        key_counts.select(*key, F.ceil(F.col("count") / tile_size).alias("tiles")),
        list(key),
    )
    left = tiled.select(
        *key, F.pmod(F.xxhash64(payload), "tiles").alias("tile"), payload.alias("one")
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    right = tiled.select(*key, all_tiles, payload.alias("other"))
    return (
        left.join(right, [*key, "tile"])
        .filter(F.col("one") < F.col("other"))
        .drop("tile")
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, as Spark would otherwise coalesce it by size."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_entry_count(rows: DataFrame, entries: int, *keys: str) -> DataFrame:
    """Repartition by `keys` to bound per-task memory for a step that holds about `entries` items in total.

    Spark sizes tasks by compressed input bytes, which is a poor estimate of the size of the hash tables they build.
    Grouping the result by columns that include `keys` requires no further shuffle.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-entries // _ENTRIES_PER_TASK),
    )
    return rows.repartition(num_partitions, *keys)
