"""Reference data in CSV files: identity exports, the tenant map and the exclusion list."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.sources.logs import MissingColumnError
from dnsferry.storage.files import Folder, sibling_path

# Mappings from DataFrame column names to CSV headers.
IDENTITY_HEADERS = {
    "org_id": "orgId",
    "origin_id": "originId",
    "label": "label",
    "origin_type_id": "originTypeId",
}
TENANT_HEADERS = {"org_id": "orgId", "tenant_id": "tenantId", "device_id": "deviceId"}
EXCLUSION_HEADERS = {"org_id": "org_id"}

# Optional files in the same directory as the identity export and the tenant map, respectively.
EXCLUSION_FILE = "excluded.csv"
ORIGIN_LABEL_FLAG = "originid_temp_feature_file_flag.txt"

# RFC 4180: quotes inside a quoted value are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads both a missing value and "" as null unless nullValue is set to a different string.
_NULL_SENTINEL = "\0no value\0"
_SEPARATOR_SENTINEL = "\x1fno separator\x1f"
# Patterns for a quoted value up to its closing quote, and for a field with its leading comma.
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f',({_OPEN_QUOTE_PATTERN}(?:"[^,]*+)?|[^,]*+)'

_log = logging.getLogger(__name__)


def read_identities(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read an identity export (a file, or a directory of files with the same header) as string columns.

    Uses `read_identities_permissive` by default. With `multiline`, quoted values may contain line breaks and
    quoted empty strings are not read as null. An unescaped quote could then consume subsequent lines, so any
    malformed record fails the read, and each file is read by a single task.
    """
    return (
        _read_csv(spark, path, IDENTITY_HEADERS)
        if multiline
        else read_identities_permissive(spark, path).drop("damage")
    )


def read_identities_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Parse an identity export line by line, so files are splittable and malformed lines don't affect other rows.

    An unclosed quoted value ends at the end of its line, missing and empty fields are null, and extra fields are
    ignored. The `damage` column is 'open_quote' for an unclosed quote, 'short' or 'long' for fewer or more fields
    than the header, and null for a well-formed line.
    """
    # With a separator that never occurs, Spark returns whole lines but still validates and drops each file's header.
    lines_df = spark.read.csv(
        path, sep=_SEPARATOR_SENTINEL, quote="", header=True, enforceSchema=False
    )
    actual_headers = [name.lower() for name in next(csv.reader(lines_df.columns), [])]
    _require_headers(path, actual_headers, IDENTITY_HEADERS)

    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD_PATTERN))
    # Filters aren't pushed down through a generator, so each line is split only once.
    fields_df = lines_df.toDF("line").select(F.explode(F.array(fields)).alias("fields"))
    field_indices = {
        name: actual_headers.index(header.lower())
        for name, header in IDENTITY_HEADERS.items()
    }
    parse_error = (
        F.when(
            F.element_at("fields", -1).rlike(rf"\A{_OPEN_QUOTE_PATTERN}\z"),
            "open_quote",
        )
        .when(F.size("fields") < len(actual_headers), "short")
        .when(F.size("fields") > len(actual_headers), "long")
    )
    parsed_columns = [
        _parse_csv_field(F.get("fields", index)).alias(name)
        for name, index in field_indices.items()
    ]
    return fields_df.select(*parsed_columns, parse_error.alias("damage"))


def read_tenant_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the tenant map with each entry's `line_no`.

    An organisation's first entry determines its route, so the map must be a single file for row order to be defined.
    """
    tenants_df = _read_csv(spark, path, TENANT_HEADERS)
    if (file_count := len(tenants_df.inputFiles())) != 1:
        raise ValueError(f"the tenant map must be one file, found {file_count}")
    return tenants_df.select(line_number().alias("line_no"), "*")


def line_number() -> Column:
    """Return each row's file line number, counting the header as line 1. Requires a single partition."""
    return F.monotonically_increasing_id() + 2


def read_exclusions(spark: SparkSession, identities_path: str) -> DataFrame | None:
    """Read the optional exclusion list next to an identity export, or return None if it is missing or unreadable."""
    if not _sibling_exists(spark, identities_path, EXCLUSION_FILE):
        return None
    try:
        exclusions_df = _read_csv(
            spark, sibling_path(identities_path, EXCLUSION_FILE), EXCLUSION_HEADERS
        )
        exclusions_df.write.format("noop").mode("append").save()
    except (MissingColumnError, PySparkException, Py4JJavaError) as error:
        _log.warning(
            "No organisation is excluded, because %s is unusable: %s",
            EXCLUSION_FILE,
            error,
        )
        return None
    return exclusions_df


def has_origin_label_flag(spark: SparkSession, tenants_path: str) -> bool:
    """Return whether the feature flag file for using origin ids as labels exists next to the tenant map."""
    return _sibling_exists(spark, tenants_path, ORIGIN_LABEL_FLAG)


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str]) -> str:
    """Write CSV that round-trips exactly through this module's readers, and return `path`."""
    df.select(*headers).toDF(*headers.values()).write.options(**_CSV_OPTIONS).csv(path)
    return path


def _read_csv(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """Read multiline CSV, failing on an unescaped quote, an incorrect field count or a header mismatch."""
    strict_options = {
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "enforceSchema": False,
    }
    # Disable column pruning: Spark only validates the field count when it parses every field.
    df = spark.read.options(
        **_CSV_OPTIONS,
        **strict_options,
        columnPruning=False,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
    ).csv(path)
    _require_headers(path, [name.lower() for name in df.columns], headers)
    return df.select(*headers.values()).toDF(*headers)


def _require_headers(
    path: str, actual_headers: Sequence[str], required_headers: Mapping[str, str]
) -> None:
    if missing := [
        header
        for header in required_headers.values()
        if header.lower() not in actual_headers
    ]:
        raise MissingColumnError(
            f"the header of {path.rpartition('/')[2]} has no {', '.join(missing)}"
        )


def _parse_csv_field(field: Column) -> Column:
    unquoted = F.substr(
        F.regexp_replace(field, rf'\A({_OPEN_QUOTE_PATTERN})"?', "$1"), F.lit(2)
    )
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def _sibling_exists(spark: SparkSession, path: str, name: str) -> bool:
    try:
        return Folder(spark, sibling_path(path, ".")).exists(name)
    except (PySparkException, Py4JJavaError) as error:
        _log.warning(
            "Taking %s as absent, because its folder can't be reached: %s", name, error
        )
        return False
