"""Command-line interface: `dnsferry [COMMAND] key=value ...`. The default command is `deliver`.

Commands that replace files take discard=MODULE:FUNCTION. This callback receives the paths of the replaced
files and must remove them from the tenant directories. The command itself does not delete them.
"""

from __future__ import annotations

import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

from dnsferry.catalog import all_queries
from dnsferry.functions.times import is_on_days
from dnsferry.operators.routing import map_origins_to_devices
from dnsferry.plans.audit import audit
from dnsferry.plans.backfill import backfill
from dnsferry.plans.compaction import compact
from dnsferry.plans.config import Arguments, RunConfig, UsageError
from dnsferry.plans.conversion import convert_lines
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.plans.merges import IdentityTable, LookupTotals
from dnsferry.plans.replay import replay_quarantine
from dnsferry.plans.rerouting import move_rerouted_orgs
from dnsferry.plans.variants import (
    deliver_both_feeds,
    deliver_by_granular_origin,
    recover_unmatched,
)
from dnsferry.session import get_or_create_session
from dnsferry.sources.directory import (
    read_identities,
    read_tenant_map,
    read_identities_permissive,
)
from dnsferry.sources.inbox import read_lines
from dnsferry.sources.logs import read_parquet_logs
from dnsferry.storage.deliveries import DeliveryStore
from dnsferry.storage.files import DiscardCallback
from dnsferry.storage.runs import Run
from dnsferry.storage.standing import list_superseded_versions
from dnsferry.streaming.base import InboxStream
from dnsferry.streaming.bypass import BypassStream
from dnsferry.streaming.delivery import DeliveryStream
from dnsferry.streaming.first_seen import DeduplicationStream
from dnsferry.streaming.silences import DeviceInactivityStream
from dnsferry.streaming.windows import BurstStream, SessionStream

_USAGE_ERROR = 2
_STREAM_MONITORS = {
    "first-copies": DeduplicationStream,
    "sessions": SessionStream,
    "bursts": BurstStream,
    "bypasses": BypassStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code. Exceptions from failed jobs propagate unchanged."""
    argv = sys.argv[1:] if argv is None else argv
    command_name = (
        "help"
        if not argv
        else "deliver" if "=" in argv[0] else argv[0].removeprefix("--")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        if command_name not in _COMMANDS:
            raise UsageError(f"there is no command {command_name!r}")
        _COMMANDS[command_name](Arguments(argv))
    except UsageError as error:
        print(f"dnsferry: {error} (see `dnsferry help`)", file=sys.stderr)
        return _USAGE_ERROR
    return 0


def _deliver(arguments: Arguments) -> None:
    """Normalise logs and deliver them. The commands down to `stream` take these arguments too.

    input_logs_location= identities_file_location= org_tenant_file_location= output_logs_location= cluster_name=
    [input_logs_format=parquet] [line_end=lf|crlf] [processing_day=] [run_name=] [spark_master=]
    [service_name=] [source_name=] [metric_prefix=] [clock=12|24] [check_tenant_map=true]
    [honour_exclusions=false] [merge_doubles=false] [keep_outcomes=false]
    [layout=keyed|plain|in-place] [multiline_identities=false] [discard=]
    """
    with _build_delivery_job(arguments) as job:
        _announce(job.run())


def _deliver_parquet_and_text(arguments: Arguments) -> None:
    """Deliver Parquet logs and text logs in a single run.

    text_logs_location=
    """
    [text_logs_path] = arguments.require("text_logs_location")
    with _build_delivery_job(arguments) as job:
        _announce(deliver_both_feeds(job, text_logs_path))


def _deliver_records(arguments: Arguments) -> None:
    """Deliver multi-origin Parquet records, routing each by its most specific origin."""
    with _build_delivery_job(arguments) as job:
        _announce(deliver_by_granular_origin(job))


def _backfill(arguments: Arguments) -> None:
    """Backfill a date range with one run per day, skipping completed days.

    first_day= last_day= [again=true discard=]
    """
    arguments.require("first_day", "last_day")
    first_day = arguments.day("first_day")
    last_day = arguments.day("last_day")
    rerun = arguments.switch("again")
    if rerun:
        arguments.require("discard")
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    with _build_delivery_job(arguments) as job:
        print(f"Ran {len(backfill(job, days, again=rerun))} of {len(days)} days.")


def _recover_unmatched(arguments: Arguments) -> None:
    """Use a newer identity export to deliver lookups that had no recipient in an earlier export.

    earlier_identities_location=
    """
    [previous_export_path] = arguments.require("earlier_identities_location")
    with _build_delivery_job(arguments) as job:
        _announce(recover_unmatched(job, previous_export_path))


def _replay_quarantined(arguments: Arguments) -> None:
    """Repair and deliver the quarantined events in the output location.

    discard=
    """
    arguments.require("discard")
    with _build_delivery_job(arguments) as job:
        _announce(replay_quarantine(job))


def _stream(arguments: Arguments) -> None:
    """Deliver hourly log directories as they arrive in the input location.

    checkpoint_location= [once=false]
    """
    [checkpoint_path] = arguments.require("checkpoint_location")
    config = RunConfig.from_arguments(arguments)
    _run_stream(
        DeliveryStream(_get_spark_session(arguments), config, checkpoint_path),
        arguments,
    )


def _compact(arguments: Arguments) -> None:
    """Compact the small files in each device directory for one day.

    output_logs_location= processing_day= discard=
    """
    output_path, *_ = arguments.require(
        "output_logs_location", "processing_day", "discard"
    )
    day = arguments.day("processing_day")
    discard = _discard(arguments)
    _announce(
        compact(DeliveryStore(_get_spark_session(arguments), output_path, discard), day)
    )


def _reroute_events(arguments: Arguments) -> None:
    """Move stored events to the routes of a corrected tenant map. Their runs must have had keep_outcomes=true.

    output_logs_location= org_tenant_file_location= discard=
    """
    output_path, tenant_map_path, _ = arguments.require(
        "output_logs_location", "org_tenant_file_location", "discard"
    )
    discard = _discard(arguments)
    spark = _get_spark_session(arguments)
    runs = move_rerouted_orgs(
        DeliveryStore(spark, output_path, discard),
        read_tenant_map(spark, tenant_map_path),
    )
    print(f"Moved events of {len(runs)} days.")


def _salvage_identities(arguments: Arguments) -> None:
    """Parse a malformed identity export line by line, and write the rows and their parse errors to Parquet.

    identities_file_location= result=
    """
    export_path, result_path = arguments.require("identities_file_location", "result")
    read_identities_permissive(
        _get_spark_session(arguments), export_path
    ).write.parquet(result_path)


def _audit(arguments: Arguments) -> None:
    """Reconcile one day's files with the published metrics. Print mismatched directories and fail if there are any.

    output_logs_location= processing_day=
    """
    output_path, _ = arguments.require("output_logs_location", "processing_day")
    day = arguments.day("processing_day")
    mismatches = (
        audit(DeliveryStore(_get_spark_session(arguments), output_path), day)
        .filter("NOT agrees")
        .drop("agrees")
        .collect()
    )
    for mismatch in mismatches:
        print(json.dumps(mismatch.asDict()))
    if mismatches:
        sys.exit(f"dnsferry: {len(mismatches)} folders don't match their metrics")


def _list_obsolete_paths(arguments: Arguments) -> None:
    """Print the paths that later runs have made obsolete, for a retention job to delete.

    output_logs_location= or table_location=
    """
    if table_path := arguments.get("table_location"):
        paths = list_superseded_versions(_get_spark_session(arguments), table_path)
    else:
        [output_path] = arguments.require("output_logs_location")
        paths = DeliveryStore(_get_spark_session(arguments), output_path).superseded()
    for path in paths:
        print(path)


def _convert_text_logs(arguments: Arguments) -> None:
    """Convert an inbox of text logs to a new Parquet archive, and quarantine malformed lines.

    input_logs_location= archive_location= quarantine_location=
    """
    input_path, archive_path, quarantine_path = arguments.require(
        "input_logs_location", "archive_location", "quarantine_location"
    )
    convert_lines(
        read_lines(_get_spark_session(arguments), input_path),
        archive_path,
        quarantine_path,
    )


def _merge_totals(arguments: Arguments) -> None:
    """Merge one complete delivery day of Parquet logs into the persistent table of aggregated lookups.

    input_logs_location= table_location= delivery_day= [discard=]
    """
    input_path, table_path, _ = arguments.require(
        "input_logs_location", "table_location", "delivery_day"
    )
    day = arguments.day("delivery_day")
    spark = _get_spark_session(arguments)
    lookups = read_parquet_logs(spark, input_path, "batch_hour")
    lookups = lookups.filter(is_on_days(lookups["batch_hour"], [day]))
    merged = LookupTotals(spark, table_path, _discard(arguments)).merge(day, lookups)
    print("The day is merged." if merged else "The day was merged before.")


def _merge_identities(arguments: Arguments) -> None:
    """Merge an identity export into the persistent table, flagging added, changed and removed rows.

    identities_file_location= table_location= [multiline_identities=false] [discard=]
    """
    _, table_path = arguments.require("identities_file_location", "table_location")
    merged = IdentityTable(
        _get_spark_session(arguments), table_path, _discard(arguments)
    ).merge(_identities(arguments))
    print("The export is merged." if merged else "The export was merged before.")


def _watch(arguments: Arguments) -> None:
    """Monitor an inbox of Parquet logs, and write the results as tables in the checkpoint location.

    for=first-copies|sessions|bursts|bypasses input_logs_location= checkpoint_location= [once=false]
    """
    _, input_path, checkpoint_path = arguments.require(
        "for", "input_logs_location", "checkpoint_location"
    )
    stream_class = arguments.choice("for", _STREAM_MONITORS, DeduplicationStream)
    _run_stream(
        stream_class(_get_spark_session(arguments), input_path, checkpoint_path),
        arguments,
    )


def _watch_devices(arguments: Arguments) -> None:
    """Monitor an inbox of Parquet logs, and record device inactivity and recovery in the checkpoint location.

    input_logs_location= identities_file_location= org_tenant_file_location= checkpoint_location= [once=false]
    [multiline_identities=false] [discard=]
    """
    input_path, tenant_map_path, checkpoint_path = arguments.require(
        "input_logs_location", "org_tenant_file_location", "checkpoint_location"
    )
    spark = _get_spark_session(arguments)
    devices = map_origins_to_devices(
        _identities(arguments), read_tenant_map(spark, tenant_map_path)
    )
    _run_stream(
        DeviceInactivityStream(
            spark, input_path, checkpoint_path, devices, discard=_discard(arguments)
        ),
        arguments,
    )


def _query(arguments: Arguments) -> None:
    """Run a query against a table directory, and write the result to Parquet or show its first rows.

    name= tables= [result=]
    """
    name, tables_path = arguments.require("name", "tables")
    if name not in (queries := all_queries()):
        raise UsageError(f"there is no query {name!r}")
    result = queries[name](_get_spark_session(arguments), tables_path)
    if arguments.get("result"):
        result.write.parquet(arguments["result"])
    else:
        result.show()


def _queries(_: Arguments) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _help(_: Arguments) -> None:
    """Show this text."""
    print(__doc__)
    for name, command in _COMMANDS.items():
        print(
            "",
            name,
            indent(inspect.getdoc(command).replace("\n\n", "\n"), "    "),
            sep="\n",
        )


def _get_spark_session(arguments: Arguments) -> SparkSession:
    return get_or_create_session(arguments.get("spark_master"))


def _build_delivery_job(arguments: Arguments) -> DeliveryJob:
    config = RunConfig.from_arguments(arguments)
    discard = _discard(arguments)
    spark = _get_spark_session(arguments)
    return DeliveryJob(
        spark, config, DeliveryStore(spark, config.output, discard, config.layout)
    )


def _identities(arguments: Arguments) -> DataFrame:
    [export_path] = arguments.require("identities_file_location")
    return read_identities(
        _get_spark_session(arguments),
        export_path,
        arguments.switch("multiline_identities"),
    )


def _discard(arguments: Arguments) -> DiscardCallback | None:
    try:
        return (
            pkgutil.resolve_name(arguments["discard"])
            if arguments.get("discard")
            else None
        )
    except (ValueError, ImportError, AttributeError) as error:
        raise UsageError(
            f"discard must name a function as MODULE:FUNCTION: {error}"
        ) from error


def _run_stream(stream: InboxStream, arguments: Arguments) -> None:
    if arguments.switch("once"):
        stream.catch_up()
    else:
        stream.follow()


def _announce(run: Run | None) -> None:
    print(f"The run {run.name} is finished." if run else "There was nothing to do.")


_COMMANDS: dict[str, Callable[[Arguments], None]] = {
    "deliver": _deliver,
    "deliver-both": _deliver_parquet_and_text,
    "deliver-records": _deliver_records,
    "backfill": _backfill,
    "recover": _recover_unmatched,
    "replay": _replay_quarantined,
    "stream": _stream,
    "compact": _compact,
    "move": _reroute_events,
    "salvage": _salvage_identities,
    "audit": _audit,
    "superseded": _list_obsolete_paths,
    "convert": _convert_text_logs,
    "merge-totals": _merge_totals,
    "merge-identities": _merge_identities,
    "watch": _watch,
    "watch-devices": _watch_devices,
    "query": _query,
    "queries": _queries,
    "help": _help,
}
