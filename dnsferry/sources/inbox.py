"""The inbox directory for hourly deliveries, each a partition such as `batch_hour=2024-03-07T13%3A00%3A00Z`.

Producers stage each delivery elsewhere and then move it into the inbox, in chronological order. A stream
that processes all available files in one batch therefore always sees complete deliveries.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.times import format_iso_timestamp
from dnsferry.operators.skew import FOLDER_WRITE_SETTINGS, repartition_by_folder
from dnsferry.session import borrowed, create_empty_dataframe
from dnsferry.sources.logs import LOG_SCHEMA
from dnsferry.storage.files import Folder

_TEXT_SCHEMA = "value string, batch_hour timestamp"
# Moving a directory preserves file modification times, and by default Spark skips files over a week old.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def hour_of(delivery: str) -> datetime:
    """Parse the batch hour from a delivery's partition directory name or path."""
    return datetime.fromisoformat(unquote(delivery.rpartition("=")[2]))


def stream_lookups(spark: SparkSession, inbox_path: str) -> DataFrame:
    """Read incoming Parquet logs as a stream."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .options(**_MAX_FILE_AGE_OPTIONS)
        .parquet(inbox_path)
    )


def stream_lines(
    spark: SparkSession, inbox_path: str, line_sep: str = "\n"
) -> DataFrame:
    """Read incoming text logs as a stream of (line, batch_hour)."""
    lines_df = (
        spark.readStream.schema(_TEXT_SCHEMA)
        .options(**_MAX_FILE_AGE_OPTIONS)
        .text(inbox_path, lineSep=line_sep)
    )
    return lines_df.withColumnRenamed("value", "line")


def read_lines(spark: SparkSession, inbox_path: str, line_sep: str = "\n") -> DataFrame:
    """Read the text logs currently in the inbox as (line, batch_hour)."""
    if not Folder(spark, inbox_path).glob("batch_hour=*"):
        return create_empty_dataframe(spark, "line string, batch_hour timestamp")
    return (
        spark.read.schema(_TEXT_SCHEMA)
        .text(inbox_path, lineSep=line_sep)
        .withColumnRenamed("value", "line")
    )


def find_hot_origins(
    spark: SparkSession, inbox_path: str, count: int = 100
) -> list[int]:
    """Return the top `count` origin ids by lookup count in the latest Parquet delivery, or [] if there is none."""
    folder = Folder(spark, inbox_path)
    if not (partitions := folder.glob("batch_hour=*")):
        return []
    origins_df = (
        spark.read.schema(LOG_SCHEMA)
        .parquet(folder.path(max(partitions, key=hour_of)))
        .select("origin_id")
    )
    ranked_df = (
        origins_df.dropna()
        .groupBy("origin_id")
        .count()
        .orderBy(F.desc("count"), "origin_id")
    )
    return [row.origin_id for row in ranked_df.take(count)]


def write_deliveries(df: DataFrame, path: str, file_format: str) -> None:
    """Write rows as 'parquet' or 'text', partitioned by `batch_hour` to match the inbox layout."""
    formatted_df = df.withColumn(
        "batch_hour", format_iso_timestamp(F.col("batch_hour"))
    )
    with borrowed(df.sparkSession, FOLDER_WRITE_SETTINGS):
        repartition_by_folder(formatted_df, ["batch_hour"]).write.partitionBy(
            "batch_hour"
        ).format(file_format).save(path)
