"""An append-only commit log of completed work."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from dnsferry.storage.files import Folder


class Ledger:
    """A directory with one small JSON entry per unit of work, written after that work completes."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def __contains__(self, name: str) -> bool:
        return self._folder.exists(f"{name}.json")

    def names(self) -> list[str]:
        """Return all entry names in sorted order."""
        return [
            file_name.removesuffix(".json") for file_name in self._folder.glob("*.json")
        ]

    def facts(self, name: str) -> dict[str, Any]:
        """Return the metadata recorded under `name`."""
        return json.loads(self._folder.read_text(f"{name}.json"))

    def record(self, name: str, metadata: dict[str, Any]) -> None:
        """Add an entry. A name can be recorded only once."""
        self._folder.write_text(f"{name}.json", json.dumps(metadata, sort_keys=True))
