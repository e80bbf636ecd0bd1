"""Tests for CLI argument parsing and commands."""

from __future__ import annotations

import pytest

from dnsferry.catalog import all_queries
from dnsferry.cli import main
from dnsferry.operators.feeds import TEXT_FEED, TYPED_FEED
from dnsferry.plans.config import REQUIRED_ARGUMENTS, Arguments, RunConfig
from dnsferry.plans.merges import IdentityTable, LookupTotals
from dnsferry.streaming.first_seen import DeduplicationStream
from tests.support import (
    deliver_batch,
    timestamp_at,
    make_log_line,
    lookup,
    collect_sorted_rows,
    format_tai64n,
)

VALID_ARGUMENTS = [f"{key}=given" for key in REQUIRED_ARGUMENTS]


def test_duplicate_key_uses_first_value_and_values_may_contain_equals_signs():
    config = RunConfig.from_arguments(
        Arguments(["stray", "input_logs_location=logs/day=7/hour=1", *VALID_ARGUMENTS])
    )
    assert config.logs == "logs/day=7/hour=1"


@pytest.mark.parametrize(
    ("words", "feed"),
    [
        ([], TYPED_FEED),
        (["parquet"], TYPED_FEED),
        (["Parquet"], TEXT_FEED),
        (["csv"], TEXT_FEED),
    ],
)
def test_selects_typed_feed_only_when_format_is_omitted_or_exactly_parquet(words, feed):
    assert (
        RunConfig.from_arguments(
            Arguments(
                [*(f"input_logs_format={fmt}" for fmt in words), *VALID_ARGUMENTS]
            )
        ).feed
        is feed
    )


@pytest.mark.parametrize("missing", REQUIRED_ARGUMENTS)
def test_missing_required_argument_returns_usage_error(missing, capsys):
    assert main([arg for arg in VALID_ARGUMENTS if not arg.startswith(missing)]) == 2
    assert missing in capsys.readouterr().err


@pytest.mark.parametrize(
    "words",
    [
        ["dance"],
        ["clock=13", *VALID_ARGUMENTS],
        ["processing_day=soon", *VALID_ARGUMENTS],
        ["query", "name=x", "tables=y"],
    ],
)
def test_invalid_arguments_return_usage_error(words):
    assert main(words) == 2


def test_help_and_query_list_do_not_require_spark_session(capsys):
    assert main([]) == main(["queries"]) == 0
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in ("backfill", "first_day=", *all_queries()))


def test_backfill_delivery_replay_and_compaction_end_to_end(site, capsys):
    site.add_lookups(
        lookup(), lookup("timeless.test", ts=None, batch_hour=timestamp_at(days=1))
    )
    assert (
        main(
            [
                "backfill",
                "first_day=2024-03-07",
                "last_day=2024-03-07",
                *site.arguments(),
            ]
        )
        == 0
    )
    for command in ([], ["replay"], ["compact"]):
        assert main([*command, "discard=builtins:list", *site.arguments()]) == 0
    assert site.store().lines().count() == 3

    capsys.readouterr()
    main(["superseded", *site.arguments()])
    assert sorted(
        path.split("/output/")[1].split("/")[0]
        for path in capsys.readouterr().out.split()
    ) == [
        "deliveries",
        "deliveries",
        "quarantine",
    ]
    for command in ("replay", "compact"):
        assert (
            main([command, "discard=tests.support:delete_files", *site.arguments()])
            == 0
        )
    assert (len(site.lines()), site.lines("quarantine")) == (3, [])


@pytest.mark.parametrize("command", ["replay", "compact", "move", "backfill"])
@pytest.mark.parametrize("discard", [[], ["discard=no.such:function"]])
def test_commands_that_replace_files_require_discard_callback(
    site, capsys, command, discard
):
    backfill_args = ["again=true", "first_day=2024-03-07", "last_day=2024-03-07"]
    assert main([command, *discard, *backfill_args, *site.arguments()]) == 2
    assert "discard" in capsys.readouterr().err


def test_move_reroutes_events_and_salvage_recovers_exports(spark, site):
    site.add_lookups(lookup())
    main(["keep_outcomes=true", "layout=plain", *site.arguments()])
    site.tenants.write_text("orgId,tenantId,deviceId\n10,acme,north\n")
    main(["move", "discard=tests.support:delete_files", *site.arguments()])
    assert [path.parts[-5:-1] for path in site.output.rglob("*.gz")] == [
        ("acme", "north", "norm", "2024-03-14")
    ]

    main(["salvage", f"result={site.folder / 'salvaged'}", *site.arguments()])
    assert (
        collect_sorted_rows(spark.read.parquet(str(site.folder / "salvaged")), "damage")
        == [(None,)] * 2
    )


def test_converted_text_logs_merge_idempotently_into_totals_table(spark, site):
    archive_path = site.folder / "archive"
    table_path = site.folder / "totals"
    deliver_batch(
        site.logs,
        5,
        make_log_line(format_tai64n(timestamp_at())),
        make_log_line(format_tai64n(timestamp_at(hours=1))),
        "a malformed line",
    )
    main(
        [
            "convert",
            f"archive_location={archive_path}",
            f"quarantine_location={site.folder / 'bad'}",
            *site.arguments(),
        ]
    )
    for _ in range(2):
        main(
            [
                "merge-totals",
                f"input_logs_location={archive_path}",
                f"table_location={table_path}",
                "delivery_day=2024-03-07",
            ]
        )
    assert collect_sorted_rows(
        LookupTotals(spark, str(table_path)).read(), "ts", "qname_count"
    ) == [(timestamp_at(hours=1), 2)]


def test_identity_export_is_merged(spark, site):
    main(
        [
            "merge-identities",
            f"table_location={site.folder / 'table'}",
            *site.arguments(),
        ]
    )
    assert (
        collect_sorted_rows(
            IdentityTable(spark, str(site.folder / "table")).read(), "change_kind"
        )
        == [("added",)] * 2
    )


def test_stream_watch_and_backfill_commands_share_one_inbox(spark, site):
    deliver_batch(site.logs, 0, lookup(), lookup())
    for command in (["stream"], ["watch", "for=first-copies"], ["watch-devices"]):
        main(
            [
                *command,
                "once=true",
                f"checkpoint_location={site.folder / command[0]}",
                *site.arguments(),
            ]
        )
    main(["backfill", "first_day=2024-03-07", "last_day=2024-03-08", *site.arguments()])
    assert site.lines() == ["2024-03-07T12:00:00,9|laptop,2,2,2,example.test,53,0"] * 2
    assert (
        DeduplicationStream(spark, str(site.logs), str(site.folder / "watch"))
        .results()
        .count()
        == 1
    )


def test_query_writes_result_to_parquet(spark, awkward_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "name=blocked_verdicts",
                f"tables={awkward_tables}",
                f"result={tmp_path / 'result'}",
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
