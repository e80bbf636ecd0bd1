"""Tests for publishing, replacing and moving output in each layout."""

from __future__ import annotations

import gzip
from datetime import date
from unittest.mock import patch

import pytest
from dnsferry.plans.backfill import backfill
from dnsferry.storage.deliveries import DeliveryStore
from dnsferry.storage.files import Folder
from dnsferry.storage.ledger import Ledger
from tests.support import (
    timestamp_at,
    make_dataframe,
    lookup,
    collect_sorted_rows,
    stopping,
)

DAYS = [date(2024, 3, 7), date(2024, 3, 8)]


def tenant_map(spark, *routes):
    return make_dataframe(
        spark,
        "org_tenants",
        [(line_number, *route) for line_number, route in enumerate(routes)],
    )


def test_plain_layout_separates_routes_and_failed_records(spark, site):
    site.tenants.write_text(
        'orgId,tenantId,deviceId\n10,acme,east\n20,acme_failed,""\n'
    )
    site.add_lookups(lookup(), lookup(None), lookup(origin_id=2))
    site.layout = "plain"
    site.job().run()

    assert sorted(
        str(path.parent.relative_to(site.output)) for path in site.output.rglob("*.gz")
    ) == [
        "acme%5Ffailed/%/norm/2024-03-14",
        "acme/east/norm/2024-03-14",
        "acme_failed/east/norm/2024-03-14",
    ]
    reader = DeliveryStore(spark, str(site.output))
    assert collect_sorted_rows(reader.lines(), "tenant_id", "device_id") == [
        ("acme", "east"),
        ("acme_failed", ""),
    ]
    assert collect_sorted_rows(reader.failures(), "tenant_id", "device_id") == [
        ("acme", "east")
    ]
    with pytest.raises(ValueError, match="has the layout 'plain'"):
        DeliveryStore(spark, str(site.output), layout="keyed").lines()


def test_in_place_layout_publishes_without_moving_files(site):
    site.add_lookups(lookup(), lookup(None), lookup(origin_id=2))
    site.layout = "in-place"
    with stopping(Ledger, "record"):
        site.job().run()
    assert site.store().lines().isEmpty()

    with patch.object(Folder, "move_all") as mock_move_all:
        site.job().run()
    assert not mock_move_all.called
    assert (
        site.store().lines().count(),
        site.store().failures().count(),
        site.store().superseded(),
    ) == (2, 1, [])


def test_day_filter_reads_only_matching_ledger_entries(site):
    site.add_lookups(lookup(ts=timestamp_at(days=0)), lookup(ts=timestamp_at(days=1)))
    backfill(site.job(), DAYS)
    with patch.object(
        Ledger, "facts", autospec=True, side_effect=Ledger.facts
    ) as mock_facts:
        assert site.store().lines(day=DAYS[1]).count() == 1
    assert [call.args[1] for call in mock_facts.call_args_list] == [
        f"backfill-{DAYS[1]}-1"
    ]
