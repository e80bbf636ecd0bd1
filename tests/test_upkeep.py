"""Tests for backfill, compaction, replay, purge, conversion and table merges, including recovery and idempotency."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dnsferry.cli import main
from dnsferry.operators import events
from dnsferry.operators.feeds import TYPED_FEED
from dnsferry.plans.archive import EventArchive
from dnsferry.plans.audit import audit, read_delivered_records
from dnsferry.plans.backfill import backfill
from dnsferry.plans.compaction import compact
from dnsferry.plans.conversion import convert_lines, read_converted
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.plans.merges import IdentityTable, LookupTotals
from dnsferry.plans.replay import replay_quarantine
from dnsferry.sources.tables import Tables
from dnsferry.storage.deliveries import RunConflictError
from dnsferry.storage.files import Folder, OwnedFolder
from dnsferry.storage.ledger import Ledger
from tests.support import (
    PROCESSING_DAY,
    timestamp_at,
    make_dataframe,
    lookup,
    collect_sorted_rows,
    stopping,
)

DAYS = [date(2024, 3, 7), date(2024, 3, 8), date(2024, 3, 9)]


def test_backfill_resumes_after_interruption_and_skips_completed_days(site):
    site.add_lookups(
        *(
            lookup(ts=timestamp_at(), batch_hour=timestamp_at(days=day, hours=23))
            for day in range(3)
        )
    )
    with stopping(Ledger, "record", after_calls=1):
        backfill(site.job(), DAYS, days_per_pass=2)

    assert backfill(site.job(), DAYS) == DAYS[2:]
    assert backfill(site.job(), DAYS) == []
    assert sorted(path.split("/")[2] for path in site.files()) == [
        f"day={day}" for day in DAYS
    ]
    assert site.lines() == ["2024-03-07T12:00:00,9|laptop,1,1,1,example.test,53,0"] * 3


def test_backfill_rerun_overwrites_day_even_when_routes_change(site):
    site.add_lookups(lookup(ts=timestamp_at(days=0)), lookup(ts=timestamp_at(days=1)))
    backfill(site.job(), DAYS[:2])
    second_day_files = {
        path: data for path, data in site.files().items() if f"day={DAYS[1]}" in path
    }
    site.tenants.write_text("orgId,tenantId,deviceId\n10,acme,north\n")
    backfill(site.job(), DAYS[:1], again=True)

    assert second_day_files.items() < site.files().items()
    assert len(site.files()) == 2
    assert collect_sorted_rows(site.store().lines(), "day", "device_id") == [
        (DAYS[0], "north"),
        (DAYS[1], "east"),
    ]
    assert site.store().metrics().count() == 2 * 5


def test_backfill_keeps_failed_rows_when_merging_duplicates(site):
    site.add_lookups(lookup(), lookup(None))
    backfill(site.job(merge_doubles=True), DAYS[:1])
    assert (len(site.lines()), len(site.lines("quarantine"))) == (1, 1)
    assert collect_sorted_rows(
        site.store().metrics().filter("metric_name = 'failed.events.count'"),
        "metric_value",
    ) == [(1,)]


def test_compaction_and_audit_only_process_requested_day(site):
    site.add_lookups(lookup(ts=timestamp_at(days=0)), lookup(ts=timestamp_at(days=1)))
    backfill(site.job(), DAYS[:2])
    compact(site.store(), DAYS[0])
    assert [
        run.split("-")[0]
        for _, run in collect_sorted_rows(site.store().lines(), "day", "run")
    ] == ["compaction", "backfill"]
    assert collect_sorted_rows(
        audit(site.store(), DAYS[1]), "stored_rows", "agrees"
    ) == [(1, True)]
    assert audit(site.store(), DAYS[2]).isEmpty()


def test_backfill_rejects_rerun_of_compacted_day(site):
    site.add_lookups(lookup())
    backfill(site.job(), DAYS[:1])
    compact(site.store(), DAYS[0])
    with pytest.raises(RunConflictError):
        backfill(site.job(), DAYS[:1], again=True)
    assert len(site.lines()) == 1


@pytest.fixture
def fragmented(site):
    """Return a site where three runs each wrote 17 lines to one partition and a two-line event to another."""
    site.add_lookups(
        *(lookup(f"host{i}.test") for i in range(17)), lookup("two\nlines.test", 2)
    )
    for run_name in ("a", "b", "c"):
        site.job(run_name=run_name).run()
    return site


def test_compaction_minimizes_file_count_and_preserves_all_lines(fragmented):
    lines_before = fragmented.lines()
    assert compact(fragmented.store(), PROCESSING_DAY, lines_per_file=10)

    compacted_files = fragmented.files()
    file_counts = Counter(
        (path.split("/")[0], len(gzip.decompress(data).splitlines()))
        for path, data in compacted_files.items()
    )
    assert file_counts == {
        ("tenant=acme", 10): 5,
        ("tenant=acme", 1): 1,
        ("tenant=zenith", 6): 1,
    }
    assert fragmented.lines() == lines_before
    assert (
        read_delivered_records(fragmented.store())
        .filter(F.col("domain") == "two\nlines.test")
        .count()
        == 3
    )
    assert compact(fragmented.store(), PROCESSING_DAY, lines_per_file=10) is None
    assert fragmented.files() == compacted_files


def test_readers_see_each_line_exactly_once_when_compaction_is_interrupted(fragmented):
    store = fragmented.store(deletes=False)
    rows_before = collect_sorted_rows(store.lines(), "line")
    with stopping(Folder, "move", after_calls=2):
        compact(store, PROCESSING_DAY)
    assert collect_sorted_rows(store.lines(), "line") == rows_before

    compact(store, PROCESSING_DAY)
    assert collect_sorted_rows(store.lines(), "line") == rows_before
    assert len(fragmented.files()) == 6 + 2
    OwnedFolder(fragmented.spark, str(fragmented.folder)).discard(store.superseded())
    assert [(line,) for line in fragmented.lines()] == rows_before


@pytest.mark.parametrize(
    "replacing",
    [
        lambda job: compact(job.store, DAYS[0]),
        lambda job: backfill(job, DAYS[:1], again=True),
        replay_quarantine,
    ],
    ids=["compaction", "backfill", "replay"],
)
def test_overwrite_requires_discard_callback_and_recovers_from_interrupted_cleanup(
    spark, site, replacing
):
    site.add_lookups(lookup(), lookup("timeless.test", ts=None), lookup(None))
    backfill(site.job(), DAYS[:1])
    with pytest.raises(ValueError, match="discard"):
        replacing(DeliveryJob(spark, site.config()))
    with stopping(OwnedFolder, "discard"):
        replacing(site.job())
    replacing(site.job())
    output_lines = site.lines() + site.lines("quarantine")
    assert len(output_lines) == len(set(output_lines)) == 3


def test_audit_accepts_multiline_label_whose_first_line_resembles_complete_event(site):
    site.identities.write_text(
        'orgId,originId,label,originTypeId\n10,1,"a,7,7,7,x,53,1\nmiddle\nb",9\n'
    )
    site.add_lookups(lookup())
    site.job(multiline_identities=True).run()
    assert collect_sorted_rows(
        audit(site.store(), PROCESSING_DAY), "stored_events", "agrees"
    ) == [(1, True)]


def test_audit_accepts_compacted_output_but_detects_corrupt_file(fragmented):
    compact(fragmented.store(), PROCESSING_DAY)
    corrupt_file = next(
        (fragmented.output / "deliveries" / "tenant=acme").rglob("*.gz")
    )
    corrupt_file.write_bytes(
        gzip.compress(gzip.decompress(corrupt_file.read_bytes())[:-9])
    )

    columns = ("tenant_id", "reported_rows", "stored_rows", "unreadable_rows", "agrees")
    audit_rows = collect_sorted_rows(
        audit(fragmented.store(), PROCESSING_DAY), *columns
    )
    assert audit_rows == [("acme", 51, 50, 1, False), ("zenith", 3, 3, 0, True)]
    with pytest.raises(SystemExit, match="1 folders"):
        main(["audit", *fragmented.arguments()])


def test_replay_delivers_repaired_events_once_and_keeps_others_quarantined(site):
    site.add_lookups(
        lookup("timeless.test", ts=None, batch_hour=timestamp_at(hours=3)),
        lookup("timeless.test", ts=None, batch_hour=timestamp_at(hours=5)),
        lookup("undecided.test", handling="url-proxy", categories=None),
        lookup(None, ts=None),
    )
    site.job().run()
    assert replay_quarantine(site.job(processing_day=date(2024, 3, 15)))
    assert replay_quarantine(site.job()) is None

    assert site.lines() == [
        "2024-03-07T05:00:00,9|laptop,2,2,2,timeless.test,53,0",
        "2024-03-07T12:00:00,9|laptop,1,1,1,undecided.test,53,0",
    ]
    assert len(site.lines("quarantine")) == 1
    assert collect_sorted_rows(
        site.store().failures(), "failed_tenant", "reason", "qname"
    ) == [("acme_failed", "no_time", None)]


def test_replay_leaves_event_unchanged_when_source_logs_are_missing(site):
    site.add_lookups(lookup("gone.test", ts=None, categories=None))
    site.add_lookups(lookup("timeless.test", ts=None))
    site.job().run()
    (site.logs / "0.parquet").unlink()
    assert replay_quarantine(site.job())
    assert replay_quarantine(site.job()) is None
    assert collect_sorted_rows(site.store().failures(), "qname", "categories") == [
        ("gone.test", None)
    ]


def test_purge_deletes_only_excluded_org_partitions_and_is_idempotent(
    spark, awkward_tables, tmp_path, workspace
):
    tables = Tables(spark, awkward_tables)
    enriched_df = events.enrich(
        events.aggregate_lookups(tables["dns_logs"]), tables.recipients()
    )
    archive = EventArchive(spark, str(tmp_path / "archive"))
    discard = OwnedFolder(spark, str(tmp_path)).discard
    archive.append(enriched_df.select(*TYPED_FEED.enriched_columns))
    files_before = set(tmp_path.rglob("*.parquet"))

    report_df = archive.purge(tables["excluded_orgs"], discard, workspace)
    assert collect_sorted_rows(
        report_df.filter("excluded"), "org_id", "rows_after"
    ) == [("30", 0)]
    files_after = set(tmp_path.rglob("*.parquet"))
    assert len({path.parent for path in files_before - files_after}) == 1
    assert (
        archive.purge(tables["excluded_orgs"], discard, workspace)
        .filter("excluded")
        .isEmpty()
    )
    assert set(tmp_path.rglob("*.parquet")) == files_after


def test_converted_and_quarantined_counts_sum_to_input_count(
    spark, awkward_tables, tmp_path
):
    lines_df = Tables(spark, awkward_tables)["dns_log_lines"]
    convert_lines(lines_df, str(tmp_path / "archive"), str(tmp_path / "bad"))
    quarantined_df = spark.read.parquet(str(tmp_path / "bad"))

    assert (
        read_converted(spark, str(tmp_path / "archive")).count()
        + quarantined_df.count()
        == lines_df.count()
    )
    assert quarantined_df.select(*lines_df.columns).exceptAll(lines_df).isEmpty()
    assert set(collect_sorted_rows(quarantined_df, "reason")) == {
        ("bad_mask",),
        ("bad_origin",),
        ("bad_stamp",),
        ("no_qname",),
    }
    assert (tmp_path / "archive" / "delivery_day=2024-03-07").is_dir()


def test_lookup_totals_merge_out_of_order_days_exactly_once(spark, tmp_path):
    totals = LookupTotals(spark, str(tmp_path))
    first_day_df, last_day_df = (
        make_dataframe(spark, "dns_logs", [lookup(ts=ts)])
        for ts in (timestamp_at(hours=9), timestamp_at(hours=2))
    )
    assert totals.merge(DAYS[2], last_day_df)
    with stopping(Ledger, "record"):
        totals.merge(DAYS[0], first_day_df)
    assert (
        totals.merged_days(),
        collect_sorted_rows(totals.read(), "qname_count"),
    ) == (DAYS[2:], [(1,)])

    assert totals.merge(DAYS[0], first_day_df)
    assert not totals.merge(DAYS[2], last_day_df)
    assert collect_sorted_rows(
        totals.read(), "ts", "qname_count", "first_day", "last_day"
    ) == [(timestamp_at(hours=9), 2, DAYS[0], DAYS[2])]


def test_lookup_totals_rewrite_history_only_on_compaction(spark, tmp_path):
    totals = LookupTotals(
        spark, str(tmp_path / "totals"), OwnedFolder(spark, str(tmp_path)).discard
    )
    totals.PARTS_PER_FOLD = 2
    versions = []
    for offset in range(5):
        totals.merge(
            DAYS[0] + timedelta(days=offset),
            make_dataframe(spark, "dns_logs", [lookup()]),
        )
        versions.append(
            sorted(
                int(path.name.split("-")[1])
                for path in (tmp_path / "totals").glob("version-*")
            )
        )
    assert versions == [[1], [2], [2, 3], [4], [4, 5]]
    assert collect_sorted_rows(
        totals.read(), "qname_count", "first_day", "last_day"
    ) == [(5, DAYS[0], date(2024, 3, 11))]


def test_identity_table_tracks_changes_across_snapshots(spark, tmp_path):
    table = IdentityTable(spark, str(tmp_path))

    def merge_and_collect(*rows):
        table.merge(make_dataframe(spark, "identities", rows))
        return collect_sorted_rows(
            table.read(), "origin_id", "change_kind", "label", "old_label"
        )

    merge_and_collect(("10", "1", "laptop", "9"), ("10", "2", "office", "1"))
    updated_rows = [("10", "1", None, "9"), (None, "3", "keyless", "9")]
    assert merge_and_collect(*updated_rows) == [
        ("1", "changed", None, "laptop"),
        ("2", "removed", "office", None),
    ]
    assert merge_and_collect(*reversed(updated_rows)) == [
        ("1", "changed", None, "laptop"),
        ("2", "removed", "office", None),
    ]
    assert collect_sorted_rows(table.keyless.read(), "label") == [("keyless",)]
    assert merge_and_collect(updated_rows[0], ("10", "2", "office", "1")) == [
        ("1", "same", None, None),
        ("2", "added", "office", None),
    ]
