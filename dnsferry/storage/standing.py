"""A versioned Parquet table in which each update commits a new version."""

from __future__ import annotations

from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dnsferry.session import create_empty_dataframe
from dnsferry.storage.files import DiscardCallback, Folder
from dnsferry.storage.ledger import Ledger

_VERSIONS = "_versions"


class VersionedTable:
    """A Parquet table whose versions are each committed atomically by a single ledger entry.

    Each version writes a new directory and may retain earlier ones, so an interrupted update leaves the previous
    version readable. Jobs record the input they have merged in the version's metadata (`notes`), so data and
    progress are committed together. Concurrent writers are not supported. Superseded directories are passed to
    the optional `discard` callback.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        discard: DiscardCallback | None = None,
    ):
        self._folder = Folder(spark, location)
        self._versions = Ledger(spark, self._folder.path(_VERSIONS))
        self._schema = schema
        self._discard = discard

    def read(self) -> DataFrame:
        """Read the current version. The result is empty before the first update."""
        return self.rows_after(0)

    def rows_after(self, num_skipped: int) -> DataFrame:
        """Read the current version, excluding its first `num_skipped` directories."""
        spark = self._folder.spark
        current = _get_latest_version(self._versions)
        paths = (
            [self._folder.path(name) for name in current["folders"][num_skipped:]]
            if current
            else []
        )
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_dataframe(spark, self._schema)
        )

    def notes(self) -> dict[str, Any]:
        """Return the job metadata stored with the current version."""
        current = _get_latest_version(self._versions)
        return current["notes"] if current else {}

    def update(self, df: DataFrame, keep: int = 0, **metadata: Any) -> None:
        """Replace all but the table's first `keep` directories with `df`, which may be derived from them."""
        previous = _get_latest_version(self._versions) or {"number": 0, "folders": []}
        version = previous["number"] + 1
        version_dir = f"version-{version}-{uuid4().hex[:8]}"
        df.write.parquet(self._folder.path(version_dir))
        data_dirs = [*previous["folders"][:keep], version_dir]
        self._versions.record(
            f"{version:010d}",
            {"number": version, "folders": data_dirs, "notes": metadata},
        )
        if self._discard and (superseded_dirs := previous["folders"][keep:]):
            self._discard([self._folder.path(name) for name in superseded_dirs])


def list_superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """List a table's directories left by superseded versions or by interrupted updates that were later retried."""
    table_dir = Folder(spark, location)
    current = _get_latest_version(Ledger(spark, table_dir.path(_VERSIONS)))
    if current is None:
        return []
    unreferenced_dirs = (
        name for name in table_dir.glob("version-*") if name not in current["folders"]
    )
    return [
        table_dir.path(name)
        for name in unreferenced_dirs
        if int(name.split("-")[1]) <= current["number"]
    ]


def _get_latest_version(ledger: Ledger) -> dict[str, Any] | None:
    names = ledger.names()
    return ledger.facts(names[-1]) if names else None
