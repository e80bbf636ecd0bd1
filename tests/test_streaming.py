"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from dnsferry.definitions import get_sql_definition
from dnsferry.functions.times import DAY
from dnsferry.storage.ledger import Ledger
from dnsferry.streaming.base import BatchTable
from dnsferry.streaming.bypass import BypassStream
from dnsferry.streaming.delivery import DeliveryStream
from dnsferry.streaming.first_seen import DeduplicationStream, NewDomainStream
from dnsferry.streaming.silences import DeviceInactivityStream
from dnsferry.streaming.windows import BurstStream, SessionStream
from tests.support import (
    deliver_batch,
    make_arrow_table,
    assert_matches_sql,
    timestamp_at,
    batch_partition_path,
    make_log_line,
    lookup,
    collect_sorted_rows,
    settings,
    format_tai64n,
    stopping,
)


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (DeduplicationStream, "first_copies"),
        (SessionStream, "origin_sessions"),
        (BypassStream, "block_bypasses"),
    ],
)
def test_results_are_independent_of_file_modification_times(
    spark, awkward_tables, site, kind, definition
):
    logs = (
        pq.read_table(f"{awkward_tables}/dns_logs.parquet")
        .sort_by("batch_hour")
        .to_pylist()
    )
    stream = kind(spark, str(site.logs), str(site.folder / "stream"))
    decreasing_mtimes = count(int(time.time()), step=-8 * DAY)
    for hour, batch in groupby(logs, key=lambda row: row["batch_hour"]):
        rows = list(batch)
        partition_dir = batch_partition_path(site.logs, hour)
        partition_dir.mkdir()
        for file_index in (0, 1):
            path = partition_dir / f"{file_index}.parquet"
            pq.write_table(
                make_arrow_table("dns_logs", rows[file_index::2]).drop_columns(
                    "batch_hour"
                ),
                path,
            )
            os.utime(path, (next(decreasing_mtimes),) * 2)
        if hour in (timestamp_at(hours=24), logs[-1]["batch_hour"]):
            stream.catch_up()
    assert_matches_sql(stream.results(), awkward_tables, get_sql_definition(definition))


def test_stream_keeps_failed_rows_when_deduplicating(spark, site):
    stream = DeliveryStream(
        spark,
        site.config(merge_doubles=True, keep_outcomes=True),
        str(site.folder / "stream"),
    )
    deliver_batch(site.logs, 3, lookup(), lookup(None))
    stream.catch_up()
    outcomes = stream.store.outcomes("batch_hour timestamp")
    assert collect_sorted_rows(outcomes, "reason", "batch_hour") == [
        (None, timestamp_at(hours=3)),
        ("no_qname", timestamp_at(hours=3)),
    ]
    assert len(site.lines("quarantine")) == 1


def test_burst_alert_is_written_in_triggering_micro_batch(spark, site):
    stream = BurstStream(spark, str(site.logs), str(site.folder / "stream"))
    deliver_batch(
        site.logs, 0, *(lookup(f"gone{i}.test", handling="nxdomain") for i in range(10))
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream.follow, every="100 milliseconds")
        deadline = time.monotonic() + 120
        while not (
            future.done()
            or any(site.folder.glob("stream/open/batch=*"))
            or time.monotonic() > deadline
        ):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    future.result()
    alerts = spark.read.parquet(str(min(site.folder.glob("stream/open/batch=*"))))
    assert collect_sorted_rows(alerts) == [
        (1, timestamp_at(minutes=-5), 10, 10),
        (1, timestamp_at(), 10, 10),
    ]


def test_seen_domains_are_tracked_without_reading_previous_output(
    spark, site, monkeypatch
):
    tenants = spark.sql("SELECT 1L AS origin_id, 'acme' AS tenant_id")
    stream = NewDomainStream(
        spark, str(site.logs), str(site.folder / "stream"), tenants
    )
    with monkeypatch.context() as patcher:
        patcher.delattr(BatchTable, "read")
        for hour, domains in enumerate([["a.test"], ["a.test", "b.test"]]):
            deliver_batch(site.logs, hour, *map(lookup, domains))
            stream.catch_up()
    assert collect_sorted_rows(stream.results(), "base_domain", "first_batch_hour") == [
        ("a.test", timestamp_at()),
        ("b.test", timestamp_at(hours=1)),
    ]


def test_inactivity_stream_alerts_once_across_micro_batches_and_ignores_unknown_origins(
    spark, site
):
    devices = spark.sql(
        "SELECT 1L AS origin_id, 'acme' AS tenant_id, 'east' AS device_id"
    )
    stream = DeviceInactivityStream(
        spark, str(site.logs), str(site.folder / "stream"), devices
    )
    deliver_batch(site.logs, 0, lookup())
    deliver_batch(site.logs, 7, lookup(origin_id=404))
    stream.catch_up()
    assert collect_sorted_rows(stream.results()) == [
        ("acme", "east", timestamp_at(hours=8), timestamp_at(), None)
    ]

    deliver_batch(site.logs, 8, lookup())
    deliver_batch(site.logs, 9, lookup(ts=timestamp_at(hours=9)))
    stream.catch_up()
    assert collect_sorted_rows(stream.results()) == [
        ("acme", "east", timestamp_at(hours=8), timestamp_at(), timestamp_at(hours=10))
    ]


def test_running_stream_switches_to_new_identity_export(spark, site):
    stream = DeliveryStream(
        spark, site.config(log_format="text"), str(site.folder / "stream")
    )
    new_export_path = site.folder / "renamed.csv"
    new_export_path.write_text("orgId,originId,label,originTypeId\n20,1,renamed,9\n")
    query = stream.start(every="100 milliseconds")
    try:
        deliver_batch(
            site.logs,
            0,
            make_log_line(format_tai64n(timestamp_at(hours=1))),
            "",
            "a malformed line",
        )
        query.processAllAvailable()
        stream.switch_export("second", str(new_export_path), timestamp_at(hours=1))
        site.identities.unlink()
        deliver_batch(site.logs, 1, make_log_line(format_tai64n(timestamp_at(hours=1))))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [line.split(",")[1] for line in site.lines()] == ["9|laptop", "9|renamed"]


def test_stream_delivers_exactly_once_after_publish_failure(spark, site):
    stream = DeliveryStream(spark, site.config(), str(site.folder / "stream"))
    deliver_batch(site.logs, 0, lookup(), lookup(None))
    with stopping(Ledger, "record"):
        stream.catch_up()
    stream.catch_up()
    assert (
        len(site.lines()),
        len(site.lines("quarantine")),
        stream.store.lines().count(),
    ) == (1, 1, 1)


def test_future_timestamp_does_not_make_other_events_late_and_old_state_is_evicted(
    spark, site
):
    stream = DeduplicationStream(spark, str(site.logs), str(site.folder / "stream"))
    first_event = lookup("first.test")
    future_event = lookup("ahead.test", ts=timestamp_at(days=400))
    boundary_event = lookup("in-time.test")
    deliver_batch(site.logs, 0, first_event, future_event, lookup(ts=None))
    stream.catch_up()
    deliver_batch(site.logs, 48, first_event, boundary_event)
    stream.catch_up()
    deliver_batch(site.logs, 500, first_event, future_event)
    stream.catch_up()

    expected = [
        ("ahead.test", timestamp_at()),
        ("first.test", timestamp_at()),
        ("in-time.test", timestamp_at(hours=48)),
    ]
    assert collect_sorted_rows(stream.results(), "qname", "batch_hour") == expected
    assert collect_sorted_rows(stream.set_aside(), "fate", "batch_hour") == [
        ("no_time", timestamp_at()),
        ("too_late", timestamp_at(hours=500)),
    ]
    assert collect_sorted_rows(
        spark.read.load(stream.checkpoint, "statestore"), "key.qname"
    ) == [("ahead.test",)]


def test_stream_rejects_max_watermark_policy(spark, site):
    with settings(
        spark, {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
    ), pytest.raises(ValueError):
        SessionStream(spark, str(site.logs), str(site.folder / "stream")).catch_up()


def test_late_lookup_merges_open_sessions_before_state_eviction(spark, site):
    stream = SessionStream(spark, str(site.logs), str(site.folder / "stream"))
    deliver_batch(
        site.logs,
        1,
        lookup(ts=timestamp_at(minutes=0)),
        lookup(ts=timestamp_at(minutes=60)),
    )
    stream.catch_up()
    assert stream.results().count() == 2

    deliver_batch(
        site.logs, 24, lookup(ts=timestamp_at(minutes=30), handling="blocked")
    )
    deliver_batch(site.logs, 26, lookup(ts=timestamp_at(hours=26)))
    stream.catch_up()
    assert collect_sorted_rows(stream.results()) == [
        (1, timestamp_at(), timestamp_at(hours=1), 3, 1),
        (1, timestamp_at(hours=26), timestamp_at(hours=26), 1, 0),
    ]
    assert spark.read.load(stream.checkpoint, "statestore").count() == 1


def test_late_arriving_blocked_lookup_triggers_bypass_alert(spark, site):
    stream = BypassStream(spark, str(site.logs), str(site.folder / "stream"))
    allowed_lookups = [
        lookup(ts=timestamp_at(minutes=10, microseconds=offset))
        for offset in (-600_000_000, -1, 0, 0, 1)
    ]
    deliver_batch(site.logs, 0, *allowed_lookups)
    stream.catch_up()
    assert stream.results().isEmpty()

    deliver_batch(site.logs, 6, lookup(handling="blocked"))
    stream.catch_up()
    assert collect_sorted_rows(stream.results()) == [
        (
            1,
            "example.test",
            timestamp_at(),
            timestamp_at(minutes=10, microseconds=-1),
            2,
        )
    ]
