"""Helpers for building test inputs and comparing results. All names and addresses in the tests are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch
from urllib.parse import quote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dnsferry.definitions import expand_definitions
from dnsferry.plans.config import RunConfig
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.storage.deliveries import DeliveryStore
from dnsferry.storage.files import OwnedFolder

START = datetime(2024, 3, 7, tzinfo=timezone.utc)
PROCESSING_DAY = date(2024, 3, 14)

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_EVENT_FIELDS = {
    "ts": _INSTANT,
    "handling": _TEXT,
    "categories": pa.list_(pa.int32()),
    "qname": _TEXT,
}
_IDENTITY_FIELDS = dict.fromkeys(
    ("org_id", "origin_id", "label", "origin_type_id"), _TEXT
)
_TENANT_FIELDS = {
    "line_no": pa.int64(),
    "org_id": _TEXT,
    "tenant_id": _TEXT,
    "device_id": _TEXT,
}
_SENDER_FIELDS = {
    "origin_id": pa.int64(),
    "client_ip": _TEXT,
    "qtype": pa.int32(),
    "resolver": _TEXT,
}
_ORIGINS_TYPE = pa.list_(pa.struct({"origin_id": _TEXT, "origin_type": pa.int32()}))
SCHEMAS = {
    "dns_logs": pa.schema({**_EVENT_FIELDS, **_SENDER_FIELDS, "batch_hour": _INSTANT}),
    "dns_log_lines": pa.schema({"line": _TEXT, "batch_hour": _INSTANT}),
    "origin_records": pa.schema(
        {"record_id": pa.int64(), **_EVENT_FIELDS, "origins": _ORIGINS_TYPE}
    ),
    "identities": pa.schema(_IDENTITY_FIELDS),
    "identities_next": pa.schema(_IDENTITY_FIELDS),
    "org_tenants": pa.schema(_TENANT_FIELDS),
    "org_tenants_next": pa.schema(_TENANT_FIELDS),
    "excluded_orgs": pa.schema({"org_id": _TEXT}),
    "origin_ranks": pa.schema({"origin_type": pa.int32(), "granularity": pa.int32()}),
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def lookup(
    qname: str | None = "example.test.", origin_id: int | None = 1, **changes: Any
) -> dict[str, Any]:
    """Build a valid Parquet feed row whose batch hour matches its event time. `changes` overrides the defaults."""
    ts = changes.get("ts") or START
    row = {
        "ts": ts,
        "handling": "normal",
        "categories": [],
        "qname": qname,
        "origin_id": origin_id,
    }
    batch_hour = ts.replace(minute=0, second=0, microsecond=0)
    return {
        **row,
        "client_ip": "10.0.0.1",
        "qtype": 1,
        "resolver": "edge",
        "batch_hour": batch_hour,
        **changes,
    }


def format_tai64n(ts: datetime) -> str:
    return f"@40000000{int(ts.timestamp()):08x}{ts.microsecond * 1000:08x}"


def make_log_line(
    timestamp: str,
    handling: str = "normal",
    origin_id: str = "1",
    qname: str = "example.test.",
    mask: str = "0",
) -> str:
    return f"{timestamp} 4 relay 10.0.0.1 198.51.100.1 {handling} {origin_id} udp {qname} 1 0 0 - {mask}"


def make_arrow_table(
    table_name: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Any]
) -> DataFrame:
    """Create a DataFrame from mappings or tuples using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(tables_dir: Path, **rows: Iterable[Any]) -> str:
    """Write every table to `tables_dir` as Parquet. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            tables_dir / f"{table_name}.parquet",
        )
    return str(tables_dir)


def batch_partition_path(inbox: Path, batch_hour: datetime) -> Path:
    return inbox / f"batch_hour={quote(f'{batch_hour:%Y-%m-%dT%H:%M:%SZ}')}"


def deliver_batch(inbox: Path, hour_offset: int, *rows: dict | str) -> None:
    """Stage a batch of lookups or text lines, then move it into its hourly inbox partition."""
    staging_dir = inbox.parent / "draft"
    staging_dir.mkdir()
    if isinstance(rows[0], str):
        (staging_dir / "feed.log").write_text("\n".join(rows))
    else:
        pq.write_table(
            make_arrow_table("dns_logs", rows).drop_columns("batch_hour"),
            staging_dir / "feed.parquet",
        )
    staging_dir.rename(batch_partition_path(inbox, timestamp_at(hours=hour_offset)))


def delete_files(paths: Sequence[str]) -> None:
    """Delete local files. Used as the CLI's `discard` callback."""
    for path in paths:
        Path(urlparse(path).path).unlink()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    """Expand the library's definitions in `sql` and run it in DuckDB against the tables in `tables_dir`."""
    return _connect_duckdb(tables_dir).sql(expand_definitions(sql)).fetchall()


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert that `df` has the same columns and rows as `sql`, including duplicates, and return the row count."""
    reference = _connect_duckdb(tables_dir).sql(expand_definitions(sql))
    assert df.columns == reference.columns
    actual, expected = (
        Counter(map(_normalize_value, rows))
        for rows in (collect_sorted_rows(df), reference.fetchall())
    )
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
    return actual.total()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Inject a failure into a method after `after_calls` calls and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count()

    def call_or_fail(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) >= after_calls:
            raise InterruptedError("stopped by the test")
        return original_method(*args, **kwargs)

    with patch.object(owner, method, call_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


class LocalDeployment:
    """A minimal deployment with two organisations, each with one origin. Its file helpers do not use Spark."""

    def __init__(self, spark: SparkSession, root_dir: Path):
        self.spark = spark
        self.folder = root_dir
        self.logs = root_dir / "logs"
        self.identities = root_dir / "identities.csv"
        self.tenants = root_dir / "tenants.csv"
        self.output = root_dir / "output"
        self.layout: str | None = None
        self.logs.mkdir()
        self.identities.write_text(
            "orgId,originId,label,originTypeId\n10,1,laptop,9\n20,2,office,1\n"
        )
        self.tenants.write_text(
            "orgId,originId,tenantId,deviceId\n10,0,acme,east\n20,0,zenith,west\n"
        )

    def add_lookups(self, *rows: Mapping[str, Any]) -> None:
        pq.write_table(
            make_arrow_table("dns_logs", rows),
            self.logs / f"{len(list(self.logs.iterdir()))}.parquet",
        )

    def config(self, **overrides: Any) -> RunConfig:
        paths = {
            name: str(getattr(self, name))
            for name in ("logs", "identities", "tenants", "output")
        }
        return RunConfig(**{**paths, "processing_day": PROCESSING_DAY, **overrides})

    def arguments(self) -> list[str]:
        return [
            f"input_logs_location={self.logs}",
            f"identities_file_location={self.identities}",
            f"org_tenant_file_location={self.tenants}",
            f"output_logs_location={self.output}",
            f"processing_day={PROCESSING_DAY}",
            "cluster_name=blue",
        ]

    def store(self, deletes: bool = True) -> DeliveryStore:
        """Return the output store. Superseded files are deleted immediately unless `deletes` is false."""
        discard = (
            OwnedFolder(self.spark, str(self.folder)).discard
            if deletes
            else lambda paths: None
        )
        return DeliveryStore(self.spark, str(self.output), discard, self.layout)

    def job(self, **overrides: Any) -> DeliveryJob:
        return DeliveryJob(self.spark, self.config(**overrides), self.store())

    def files(self, dataset: str = "deliveries") -> dict[str, bytes]:
        """Return the contents of a dataset's non-hidden files, keyed by relative path."""
        root = self.output / dataset
        return {
            str(path.relative_to(root)): path.read_bytes()
            for path in root.rglob("[!._]*")
            if path.is_file()
        }

    def lines(self, dataset: str = "deliveries") -> list[str]:
        """Return the sorted lines of all gzip files visible to a consumer that lists the directories directly."""
        contents = map(gzip.decompress, self.files(dataset).values())
        return sorted(
            line.decode() for content in contents for line in content.splitlines()
        )


def _connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{tables_dir}/{table_name}.parquet')"
        )
    return connection


def _normalize_value(value: Any) -> Any:
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return round(value, 9) if isinstance(value, float) else value


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, str(value) if isinstance(value, (list, dict)) else value)
        for value in row
    )
