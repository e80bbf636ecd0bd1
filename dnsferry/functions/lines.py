"""The line format that tenants receive: `time,label,count,count,count,domain,port,blocked`, unquoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DNS_PORT = 53
MAX_LINES_PER_FILE = 1_000_000

_RECORD_START_PATTERN = r"\A[+-]?\d{4,}-\d\d-\d\dT\d\d:\d\d:\d\d,"
_RECORD_PATTERN = (
    rf"(?s){_RECORD_START_PATTERN}.*,\d+,\d+,\d+,[^,]*,{DNS_PORT},[01](?=\n|\z)"
)


def format_nullable(text: Column) -> Column:
    """Format a string for labels and directory names, rendering a missing value as the literal `null`."""
    return F.coalesce(text, F.lit("null"))


def identity_label(origin_type_id: Column, name: Column) -> Column:
    """Build the default event label from the origin's type and display name."""
    return F.concat(format_nullable(origin_type_id), F.lit("|"), format_nullable(name))


def line_fields() -> list[Column]:
    """Return the eight output fields. Requires the columns event_time, label, event_count, domain and blocked."""
    counts = [
        F.col("event_count").alias(name)
        for name in ("count_in", "count_out", "count_sum")
    ]
    port = F.lit(DNS_PORT).alias("port")
    return [
        F.col("event_time"),
        F.col("label"),
        *counts,
        F.col("domain"),
        port,
        F.col("blocked"),
    ]


def format_delivery_line() -> Column:
    """Join `line_fields` with commas. Commas and line breaks inside values are not escaped."""
    return F.concat_ws(",", *line_fields())


def is_record_start(line: Column) -> Column:
    """Check whether a line of a delivered file starts a new record rather than continuing a multiline one."""
    return line.rlike(_RECORD_START_PATTERN)


def extract_leading_record(text: Column) -> Column:
    """Extract the longest prefix of whole lines that matches the eight-field record format; null if none matches."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def parse_delivery_line(record: Column) -> list[Column]:
    """Parse `format_delivery_line` output. Only labels contain commas, so other fields are indexed from either end."""
    event_time = F.substring_index(record, ",", 1)
    tail = F.substring_index(record, ",", -6)
    label_length = F.length(record) - F.length(event_time) - F.length(tail) - 2
    tail_types = {
        "count_in": "bigint",
        "count_out": "bigint",
        "count_sum": "bigint",
        "domain": "string",
        "port": "int",
        "blocked": "int",
    }
    tail_fields = F.split(tail, ",")
    return [
        event_time.alias("event_time"),
        F.substr(record, F.length(event_time) + 2, label_length).alias("label"),
        *(
            F.get(tail_fields, i).try_cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(tail_types.items())
        ),
    ]


def has_line_break(text: Column) -> Column:
    """Check whether a string contains a carriage return or a line feed."""
    return text.contains("\n") | text.contains("\r")


def line_breaks(text: Column) -> Column:
    """Count the line breaks (LF, CR or CRLF) in a string; 0 for null."""
    return F.when(
        has_line_break(text), F.regexp_count(text, F.lit(r"\r\n|\r|\n"))
    ).otherwise(0)


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.octet_length(text)).otherwise(
        F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)
    )
