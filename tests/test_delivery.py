"""Tests for the delivery job and its variants, verified against the output files visible to tenants."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dnsferry.operators import metrics, origins
from dnsferry.plans import delivery, variants
from dnsferry.plans.audit import read_delivered_records
from dnsferry.plans.delivery import DeliveryJob, TenantMapError, deliver_from_arguments
from dnsferry.plans.upkeep_queries import compact_delivery_folders
from dnsferry.sources.directory import EXCLUSION_FILE, ORIGIN_LABEL_FLAG
from dnsferry.sources.tables import Tables
from dnsferry.storage.deliveries import RunConflictError, StagingArea
from dnsferry.storage.files import Folder, OwnedFolder
from dnsferry.storage.ledger import Ledger
from tests.support import (
    PROCESSING_DAY,
    make_arrow_table,
    timestamp_at,
    make_log_line,
    lookup,
    collect_sorted_rows,
    run_sql,
    format_tai64n,
    stopping,
)

LOOKUPS = [
    lookup("a.test.", 1, ts=timestamp_at(hours=1)),
    lookup("a.test.", 1, ts=timestamp_at(hours=14)),
    lookup("b.test", 2, handling="phish"),
    lookup(None, 2),
    lookup("nobody.test", 3),
]
LINES = [
    "2024-03-07T02:00:00,9|laptop,2,2,2,a.test,53,0",
    "2024-03-07T12:00:00,1|office,1,1,1,b.test,53,1",
]


def test_run_writes_lines_failures_and_metrics(site):
    site.add_lookups(*LOOKUPS)
    run = site.job(run_name="nightly").run()

    assert site.lines() == LINES
    assert sorted(re.sub(r"part-.*\.txt", "*.txt", path) for path in site.files()) == [
        "tenant=acme/device=east/day=2024-03-14/nightly.*.txt.gz",
        "tenant=zenith/device=west/day=2024-03-14/nightly.*.txt.gz",
    ]
    [quarantine_file] = site.files("quarantine")
    assert quarantine_file.startswith(
        "tenant=zenith_failed/device=west/day=2024-03-14/"
    )
    assert [json.loads(line)["reason"] for line in site.lines("quarantine")] == [
        "no_qname"
    ]
    metric_rows = collect_sorted_rows(
        site.store().metrics(), "org_key", "metric_name", "metric_value"
    )
    metric_values = {(org_key, name): value for org_key, name, value in metric_rows}
    assert metric_values.pop((None, metrics.DURATION)).is_integer()
    assert list(metric_values.values()) == [0, 1, 2, 0, 1, 1, 1, 0]
    assert site.store().is_finished(run.name)
    assert not list((site.output / "_staging").iterdir())


def test_applies_origin_label_flag_24_hour_format_and_exclusions(site):
    site.add_lookups(*LOOKUPS)
    (site.folder / ORIGIN_LABEL_FLAG).touch()
    (site.folder / EXCLUSION_FILE).write_text("org_id\n20\n")
    site.job(twelve_hour=False, honour_exclusions=True).run()

    assert site.lines() == ["2024-03-07T14:00:00,1,2,2,2,a.test,53,0"]
    assert site.lines("quarantine") == []
    assert set(collect_sorted_rows(site.store().metrics(), "org_key")) == {
        (None,),
        (10,),
    }


@pytest.mark.parametrize(
    ("owner", "step", "calls"),
    [
        (StagingArea, "write_metrics", 0),
        (Folder, "move", 2),
        (Folder, "move", 4),
        (Ledger, "record", 0),
    ],
    ids=[
        "while staging",
        "between two tenants",
        "before the metrics",
        "before the finish is recorded",
    ],
)
def test_restart_delivers_exactly_once(site, owner, step, calls):
    site.add_lookups(*LOOKUPS)
    with stopping(owner, step, after_calls=calls):
        site.job().run()
    files_before_restart = site.files()
    assert site.store().finished_runs() == []
    assert site.store().lines().isEmpty()

    site.job().run()
    files_after_restart = site.files()
    assert files_before_restart.items() <= files_after_restart.items()
    assert (
        site.lines(),
        len(site.lines("quarantine")),
        site.store().metrics().count(),
    ) == (LINES, 1, 9)
    assert not list((site.output / "_staging").iterdir())

    site.job().run()
    assert site.files() == files_after_restart


def test_restart_cleans_up_staging_directory_of_committed_run(site):
    site.add_lookups(*LOOKUPS)
    with stopping(OwnedFolder, "remove"):
        site.job().run()
    site.job().run()
    assert site.lines() == LINES
    assert not list((site.output / "_staging").iterdir())


def test_runs_append_to_shared_partitions_without_overwriting(site):
    site.add_lookups(*LOOKUPS)
    site.job(run_name="first").run()
    first_run_files = site.files()
    site.job(run_name="second").run()
    assert first_run_files.items() < site.files().items()
    assert site.lines() == sorted(LINES * 2)


def test_files_respect_line_limit_with_multiline_values(site, monkeypatch):
    monkeypatch.setattr(delivery, "MAX_LINES_PER_FILE", 10)
    qnames = [f"host{i}\n.test" if i % 2 else f"host{i}.test" for i in range(40)]
    site.add_lookups(*map(lookup, qnames))
    site.job().run()

    assert (
        max(len(gzip.decompress(data).splitlines()) for data in site.files().values())
        <= 10
    )
    assert collect_sorted_rows(
        read_delivered_records(site.store()), "domain"
    ) == sorted((qname,) for qname in qnames)


def test_qname_with_many_line_breaks_does_not_fragment_other_files(site):
    single_line_rows = [
        lookup(f"host{i}.test", origin_id) for i in range(1500) for origin_id in (1, 2)
    ]
    two_line_rows = [lookup(f"host{i}\n.test", 1) for i in range(1500)]
    site.add_lookups(
        *single_line_rows, *two_line_rows, lookup("a" + "\n" * 2000 + "b", 2)
    )
    site.job().run()
    assert sorted(
        len(gzip.decompress(data).splitlines()) for data in site.files().values()
    ) == [1500, 1500, 2001, 3000]


def test_new_files_at_same_input_path_start_new_run(site):
    site.add_lookups(*LOOKUPS)
    first_run = site.job().run()
    assert site.job().run() == first_run
    (site.logs / "0.parquet").unlink()
    site.add_lookups(lookup("new.test"))
    assert site.job().run() != first_run
    assert site.lines() == [*LINES, "2024-03-07T12:00:00,9|laptop,1,1,1,new.test,53,0"]


def test_rerunning_committed_run_with_changed_logs_raises_conflict(site):
    site.add_lookups(*LOOKUPS)
    site.job(run_name="nightly").run()
    site.add_lookups(lookup("new.test"))
    with pytest.raises(RunConflictError, match="other log files"):
        site.job(run_name="nightly").run()


@pytest.mark.parametrize(
    ("owner", "step"), [(StagingArea, "write_metrics"), (Ledger, "record")]
)
def test_restart_after_midnight_preserves_processing_day(spark, site, owner, step):
    site.add_lookups(*LOOKUPS)
    config = site.config(processing_day=None)
    with stopping(owner, step):
        DeliveryJob(spark, config, clock=lambda: PROCESSING_DAY).run()
    for _ in range(2):
        DeliveryJob(
            spark, config, clock=lambda: PROCESSING_DAY + timedelta(days=1)
        ).run()
    assert site.lines() == LINES
    assert all(f"day={PROCESSING_DAY}" in path for path in site.files())


def test_interrupted_run_completes_after_logs_are_replaced(site):
    site.add_lookups(*LOOKUPS)
    with stopping(Folder, "move", after_calls=2):
        site.job().run()
    (site.logs / "0.parquet").unlink()
    site.add_lookups(lookup("new.test"))
    site.job().run()
    assert site.lines() == [*LINES, "2024-03-07T12:00:00,9|laptop,1,1,1,new.test,53,0"]


def test_size_metric_uses_utf16_and_excludes_trailing_newline_per_file(spark):
    route = {"org_key": 1, "tenant_id": "t", "device_id": "d"}
    fields = {**route, "event_time": "T", "label": "😀", "domain": "", "blocked": 0}
    columns = {
        name: F.lit(value) for name, value in {**fields, "event_count": 2**31}.items()
    }
    outcomes_df = spark.range(1_048_576).withColumns(
        {**columns, "reason": F.lit(None).cast("string")}
    )
    line = f"T,😀,{2**31},{2**31},{2**31},,53,0"
    code_units = sum(
        len("\n".join([line] * num_lines).encode("utf-16-be")) // 2
        for num_lines in (1_000_000, 48_576)
    )

    metric_values = dict(
        collect_sorted_rows(
            metrics.compute_org_metrics(outcomes_df), "metric_name", "metric_value"
        )
    )
    assert metric_values[metrics.DELIVERED_SIZE] == 2 * code_units // 2**20
    assert metric_values[metrics.RAW_EVENTS] == 2**51


def test_tenant_map_is_validated_before_reading_logs(spark, site):
    site.tenants.write_text(site.tenants.read_text() + "x,0,acme,north\n")
    with pytest.raises(TenantMapError, match="line 4"):
        deliver_from_arguments(
            spark,
            [
                "input_logs_location=/no/such/logs",
                "metric_prefix=dns",
                *site.arguments(),
            ],
        )
    metric_rows = collect_sorted_rows(
        site.store().metrics(),
        "metric_name",
        "metric_value",
        "tenant_id",
        "device_id",
        "cluster_name",
    )
    assert metric_rows == [("dns.failures.count", 1.0, "all", "all", "blue")]
    assert site.files() == {}


def test_original_error_is_raised_when_failure_metric_cannot_be_published(spark, site):
    site.output.write_text("a file where the output folder should be")
    with pytest.raises(AnalysisException, match="no/such/logs"):
        deliver_from_arguments(
            spark, ["input_logs_location=/no/such/logs", *site.arguments()]
        )


def test_aggregates_lookups_across_feeds_and_quarantines_malformed_lines(site):
    site.add_lookups(lookup("a.test", categories=[0, 2]))
    bad_line = make_log_line("garbled", qname="a.test", mask="1d")
    (site.folder / "feed.log").write_text(
        f"{make_log_line(format_tai64n(timestamp_at(hours=3)), qname='a.test', mask='1d')}\n{bad_line}\n"
    )
    variants.deliver_both_feeds(site.job(), str(site.folder / "feed.log"))

    assert site.lines() == ["2024-03-07T03:00:00,9|laptop,2,2,2,a.test,53,0"]
    bad_lines_df = site.store().set_aside(
        variants.BAD_LINES, "line string, reason string"
    )
    assert collect_sorted_rows(bad_lines_df, "line", "reason") == [
        (bad_line, "bad_stamp")
    ]


def test_routes_by_most_granular_origin_and_quarantines_unresolved_records(site):
    origin_lists = [
        [("2", 1), ("1", 9)],
        [],
        [("1", 9), ("2", 99)],
        [("pending", 36), ("2", 1)],
        [("3", 36), ("2", 1)],
    ]
    records = [
        (record_id, timestamp_at(), "normal", [], "a.test", origins)
        for record_id, origins in enumerate(origin_lists)
    ]
    pq.write_table(
        make_arrow_table("origin_records", records), site.logs / "records.parquet"
    )
    variants.deliver_by_granular_origin(site.job())

    assert site.lines() == ["2024-03-07T12:00:00,9|laptop,1,1,1,a.test,53,0"]
    unresolved_df = site.store().set_aside(
        variants.UNRESOLVED_RECORDS, "record_id bigint, status string"
    )
    assert collect_sorted_rows(unresolved_df, "record_id", "status") == [
        (1, "empty"),
        (2, "unknown_origin_type"),
        (3, "bad_origin_id"),
    ]


def test_large_ranking_table_resolves_same_origins_as_inline_ranking(
    spark, awkward_tables, workspace
):
    tables = Tables(spark, awkward_tables)
    records_df = tables["origin_records"]
    ranking_df = tables["origin_ranks"]
    unused_types_df = spark.range(1000, 50_000).selectExpr("int(id)", "int(-id)")
    columns = ("record_id", "status", "origin_id", "origin_type", "granularity")
    resolved_df = origins.resolve_origins_by_table(
        records_df, ranking_df.union(unused_types_df), workspace
    )
    assert collect_sorted_rows(resolved_df, *columns) == collect_sorted_rows(
        origins.resolve_origins(records_df, dict(collect_sorted_rows(ranking_df))),
        *columns,
    )


def test_recovery_appends_only_newly_matched_lookups_and_retains_unmatched(spark, site):
    site.add_lookups(*LOOKUPS, lookup("later.test", 4))
    site.job().run()
    first_run_files = site.files()

    header = "orgId,originId,label,originTypeId\n"
    second_export = site.folder / "second.csv"
    third_export = site.folder / "third.csv"
    second_export.write_text(f"{header}20,1,moved,9\n10,3,phone,7\n")
    variants.recover_unmatched(
        site.job(identities=str(second_export)), str(site.identities)
    )
    assert first_run_files.items() < site.files().items()
    assert set(site.lines()) - set(LINES) == {
        "2024-03-07T12:00:00,7|phone,1,1,1,nobody.test,53,0"
    }

    third_export.write_text(f"{header}10,3,phone,7\n10,4,tablet,7\n")
    unmatched_path = site.output / "set_aside" / f"kind={variants.UNMATCHED_LOOKUPS}"
    variants.recover_unmatched(
        DeliveryJob(
            spark, site.config(logs=str(unmatched_path), identities=str(third_export))
        ),
        str(second_export),
    )
    assert len(site.lines()) == 4
    assert "2024-03-07T12:00:00,7|tablet,1,1,1,later.test,53,0" in site.lines()


def expected_files(
    tables_dir: str, events_sql: str
) -> dict[tuple, dict[int, list[bytes]]]:
    """Return expected lines by route and file: one file for single-line events, one per log2 bucket of line breaks."""
    sql = f"WITH judged AS {events_sql} SELECT tenant_id, device_id, ${{delivery_line}} FROM ${{delivered_rows}}"
    files_by_route = defaultdict(lambda: defaultdict(list))
    for tenant_id, device_id, record in run_sql(tables_dir, sql):
        lines = record.encode().splitlines()
        files_by_route[tenant_id, device_id][(len(lines) - 1).bit_length()] += lines
    return files_by_route


def expected_folders(tables_dir: str, events_sql: str) -> dict[tuple, list[bytes]]:
    return {
        route: sum(files.values(), [])
        for route, files in expected_files(tables_dir, events_sql).items()
    }


def test_compaction_preserves_lines_from_all_daily_runs(spark, awkward_tables):
    assert collect_sorted_rows(
        compact_delivery_folders(spark, awkward_tables)
    ) == sorted(
        (*route, len(lines), sum(map(zlib.crc32, lines)), 1)
        for route, lines in expected_folders(awkward_tables, "${daily_events}").items()
    )
