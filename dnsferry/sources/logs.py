"""Readers for the two log feeds: typed Parquet and headerless, space-delimited text."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.functions.ids import origin_number

LOG_TYPES = {
    "ts": "timestamp",
    "handling": "string",
    "categories": "array<int>",
    "qname": "string",
    "origin_id": "bigint",
    "client_ip": "string",
    "qtype": "int",
    "resolver": "string",
    "batch_hour": "timestamp",
}
LOG_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LOG_TYPES.items())
LOOKUP_COLUMNS = ("ts", "handling", "categories", "qname", "origin_id")

# Zero-based indices of the text log fields required for delivery.
TEXT_FIELDS = {"stamp": 0, "handling": 5, "origin_id": 6, "qname": 8, "mask": 13}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def compute_files_digest(spark: SparkSession, *paths: str) -> str | None:
    """Hash the path, size and modification time of all files under `paths`. Return None if a path doesn't exist."""
    try:
        files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    except AnalysisException:
        return None
    [digest] = files_df.agg(
        F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{digest % 2**64:016x}"


def read_parquet_logs(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read `LOOKUP_COLUMNS`, plus any `extra_columns` defined in `LOG_TYPES`, from Parquet logs.

    The timestamp column may be named `ts` or `timestamp`; values without a time zone are treated as UTC.
    Origin ids may be strings or integers of any width. A missing column raises `MissingColumnError`, since
    it would otherwise be read as nulls and cause every event to fail.
    """
    source_types = dict(spark.read.parquet(path).dtypes)
    column_mapping = {name: name for name in (*LOOKUP_COLUMNS, *extra_columns)}
    if "ts" not in source_types and "timestamp" in source_types:
        column_mapping["ts"] = "timestamp"
    if missing := [
        name for name in column_mapping.values() if name not in source_types
    ]:
        raise MissingColumnError(
            f"the Parquet logs have no column {', '.join(missing)}"
        )

    origin_id_is_string = source_types["origin_id"] == "string"
    read_types = (
        LOG_TYPES | {"origin_id": "string"} if origin_id_is_string else LOG_TYPES
    )
    schema = ", ".join(
        f"`{source_name}` {read_types[name]}"
        for name, source_name in column_mapping.items()
    )
    logs_df = (
        spark.read.schema(schema)
        .parquet(path)
        .select(*column_mapping.values())
        .toDF(*column_mapping)
    )
    return (
        logs_df.withColumn("origin_id", origin_number(F.col("origin_id")))
        if origin_id_is_string
        else logs_df
    )


def read_log_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read plain or compressed text logs into a single `line` column.

    Lines are split only on `line_sep`, because a client can include a carriage return in a query name.
    """
    return spark.read.text(path, lineSep=line_sep).select(F.col("value").alias("line"))


def split_log_lines(lines_df: DataFrame) -> DataFrame:
    """Split each `line` on single spaces and add the `TEXT_FIELDS` columns. Empty and missing fields are null.

    The origin id is parsed as a number, or null if invalid. Other fields remain strings, which preserves
    all-digit masks.
    """
    tokens = F.split("line", " ", max(TEXT_FIELDS.values()) + 2)
    fields = {
        name: F.nullif(F.get("pieces", index), F.lit(""))
        for name, index in TEXT_FIELDS.items()
    }
    fields["origin_id"] = origin_number(fields["origin_id"])
    # Filters aren't pushed down through a generator, so each line is split once even when filtering on many fields.
    return (
        lines_df.withColumn("pieces", F.explode(F.array(tokens)))
        .withColumns(fields)
        .drop("pieces")
    )
