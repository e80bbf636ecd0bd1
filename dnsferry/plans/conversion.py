"""Convert text logs to a typed archive that any consumer of the Parquet feed can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.times import utc_day
from dnsferry.operators.feeds import parse_log_lines
from dnsferry.session import run_concurrently
from dnsferry.sources.logs import LOG_TYPES, LOOKUP_COLUMNS

_ARCHIVE_COLUMNS = (*LOOKUP_COLUMNS, "batch_hour")


def convert_lines(lines: DataFrame, archive_path: str, quarantine_path: str) -> None:
    """Parse (line, batch_hour) rows into two new Parquet tables, both partitioned by delivery day.

    Valid lines are written to `archive_path` as lookups. Invalid lines are written unchanged to
    `quarantine_path` with their failure reason. No shuffle is required.
    """
    parsed_df = parse_log_lines(lines).withColumn(
        "delivery_day", utc_day(F.col("batch_hour"))
    )
    valid_df = parsed_df.filter(F.col("reason").isNull()).select(
        *_ARCHIVE_COLUMNS, "delivery_day"
    )
    invalid_df = parsed_df.filter(F.col("reason").isNotNull()).select(
        "line", "reason", "batch_hour", "delivery_day"
    )
    run_concurrently(
        lines.sparkSession,
        lambda: valid_df.write.partitionBy("delivery_day").parquet(archive_path),
        lambda: invalid_df.write.partitionBy("delivery_day").parquet(quarantine_path),
    )


def read_converted(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read lookups, including `delivery_day`, from an archive written by `convert_lines`."""
    ddl_fields = [f"{name} {LOG_TYPES[name]}" for name in _ARCHIVE_COLUMNS]
    return spark.read.schema(", ".join([*ddl_fields, "delivery_day date"])).parquet(
        archive_path
    )
