"""Export source tables as input files for the delivery jobs, without adding or modifying rows."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from dnsferry.session import run_concurrently
from dnsferry.sources import directory, inbox
from dnsferry.sources.tables import Tables
from dnsferry.storage.files import sibling_path

_DELIVERY_FORMATS = {"dns_logs": "parquet", "dns_log_lines": "text"}
_INBOX = "inbox"


class LandingZone:
    """Exports source tables to a new workspace. Each export method writes one job input and returns its path."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.workspace = self.tables.workspace
        self.inbox = self.workspace.path(_INBOX)

    def identities(self, table: str = "identities") -> str:
        """Write an identity export as CSV in its own directory. Values may span multiple lines."""
        path = f"{self.workspace.new_path('export')}/identities.csv"
        return directory.write_csv(self.tables[table], path, directory.IDENTITY_HEADERS)

    def tenant_map(self, table: str = "org_tenants") -> str:
        """Write the tenant map as a single CSV file ordered by `line_no`."""
        path = self.workspace.path(f"{table}.csv")
        return directory.write_csv(
            self.tenant_lines(table), path, directory.TENANT_HEADERS
        )

    def tenant_lines(self, table: str = "org_tenants") -> DataFrame:
        """Return the tenant table in file order, with a `file_line` column.

        A single partition is safe because the table is configuration and doesn't grow with the data.
        """
        sorted_df = self.tables[table].coalesce(1).sortWithinPartitions("line_no")
        return sorted_df.withColumn("file_line", directory.line_number())

    def exclusions(self, identities_path: str) -> str:
        """Write the exclusion list next to the identity export it applies to."""
        path = sibling_path(identities_path, directory.EXCLUSION_FILE)
        return directory.write_csv(
            self.tables["excluded_orgs"], path, directory.EXCLUSION_HEADERS
        )

    def text_logs(self) -> str:
        """Write the text logs as headerless files."""
        path = self.workspace.path("text_logs")
        self.tables["dns_log_lines"].select("line").write.text(path)
        return path

    def deliveries(self, table: str) -> str:
        """Write a log table as hourly partitions in the inbox layout."""
        dir_name = f"{table}_deliveries"
        inbox.write_deliveries(
            self.tables[table], self.workspace.path(dir_name), _DELIVERY_FORMATS[table]
        )
        return self.workspace.path(dir_name)

    def arrivals(self, table: str, num_batches: int) -> Iterator[list[datetime]]:
        """Move a log table's hourly partitions into `self.inbox` in chronological batches.

        After each batch, yield all hours moved so far.
        """
        staging_dir = self.deliveries(table).rpartition("/")[2]
        paths_by_hour = {
            inbox.hour_of(path): path
            for path in self.workspace.glob(f"{staging_dir}/batch_hour=*")
        }
        hours = sorted(paths_by_hour)
        for start, end in pairwise(
            sorted(
                {len(hours) * batch // num_batches for batch in range(num_batches + 1)}
            )
        ):
            for hour in hours[start:end]:
                self.workspace.move(
                    paths_by_hour[hour],
                    paths_by_hour[hour].replace(staging_dir, _INBOX, 1),
                )
            yield hours[:end]

    def files(self, *tables: str) -> list[str]:
        """Export several tables concurrently and return the job input paths."""
        exporters = {
            "dns_logs": partial(self.tables.path, "dns_logs"),
            "dns_log_lines": self.text_logs,
            "origin_records": partial(self.tables.path, "origin_records"),
            "identities": self.identities,
            "identities_next": partial(self.identities, "identities_next"),
            "org_tenants": self.tenant_map,
        }
        return run_concurrently(self.spark, *(exporters[table] for table in tables))
