"""Delivery run configuration and command-line argument parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import TypeVar

from dnsferry.operators.feeds import TEXT_FEED, TYPED_FEED, Feed
from dnsferry.operators.metrics import MetricTags
from dnsferry.storage.layouts import LAYOUTS

_Meaning = TypeVar("_Meaning")

PARQUET = "parquet"

# A run fails at startup if any of these arguments is missing.
REQUIRED_ARGUMENTS = (
    "input_logs_location",
    "identities_file_location",
    "org_tenant_file_location",
    "output_logs_location",
    "cluster_name",
)


class UsageError(ValueError):
    """Raised when a run's arguments are missing or invalid."""


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


class Arguments(dict[str, str]):
    """Parsed `key=value` arguments. Duplicate keys keep the first value, values may contain '=', other tokens are ignored."""

    def __init__(self, words: Iterable[str]):
        super().__init__()
        for token in words:
            key, separator, value = token.partition("=")
            if separator:
                self.setdefault(key, value)

    def require(self, *keys: str) -> list[str]:
        """Return the values of `keys`, raising `UsageError` if any is missing or empty."""
        if missing := [key for key in keys if not self.get(key)]:
            raise UsageError(f"missing arguments: {', '.join(missing)}")
        return [self[key] for key in keys]

    def choice(
        self, key: str, choices: Mapping[str, _Meaning], default: _Meaning
    ) -> _Meaning:
        """Validate the argument against `choices` and return its mapped value, or `default` if it is absent."""
        if key in self and self[key] not in choices:
            raise UsageError(
                f"{key} must be one of {', '.join(choices)}, not {self[key]!r}"
            )
        return choices[self[key]] if key in self else default

    def switch(self, key: str, default: bool = False) -> bool:
        return self.choice(key, {"true": True, "false": False}, default)

    def day(self, key: str) -> date | None:
        try:
            return date.fromisoformat(self[key]) if key in self else None
        except ValueError as error:
            raise UsageError(
                f"{key} must be a date such as 2024-03-14, not {self[key]!r}"
            ) from error


@dataclass(frozen=True)
class RunConfig:
    """Input locations, output location and options for a delivery run.

    Attributes:
        log_format: exactly 'parquet' selects the typed feed; anything else selects the text feed.
        line_end: the line terminator of the text feed.
        processing_day: the output day partition; defaults to the UTC date of the run's first attempt.
        run_name: identifies the run. By default, attempts with the same locations and unchanged log files are one run.
        layout: the file layout for a new output location, one of `LAYOUTS`.
        multiline_identities: allow multiline quoted values in the export. Its files then can't be split or salvaged.
        check_tenant_map: fail if the tenant map contains an org id that is not a 32-bit integer.
        honour_exclusions: filter out the organisations listed in `excluded.csv` next to the identity export.
        merge_doubles: deduplicate events per device and label. Ignored by replays and runs over both feeds.
        twelve_hour: write times in the established 12-hour format, without AM or PM.
        keep_outcomes: also publish a typed Parquet copy of all events.
    """

    logs: str
    identities: str
    tenants: str
    output: str
    log_format: str = PARQUET
    line_end: str = "\n"
    processing_day: date | None = None
    run_name: str | None = None
    layout: str | None = None
    multiline_identities: bool = False
    check_tenant_map: bool = False
    honour_exclusions: bool = False
    merge_doubles: bool = False
    twelve_hour: bool = True
    keep_outcomes: bool = False
    tags: MetricTags = MetricTags()

    @classmethod
    def from_arguments(cls, arguments: Arguments) -> RunConfig:
        logs, identities, tenants, output, cluster = arguments.require(
            *REQUIRED_ARGUMENTS
        )
        return cls(
            logs,
            identities,
            tenants,
            output,
            log_format=arguments.get("input_logs_format", PARQUET),
            line_end=arguments.choice("line_end", {"lf": "\n", "crlf": "\r\n"}, "\n"),
            processing_day=arguments.day("processing_day"),
            run_name=arguments.get("run_name"),
            layout=arguments.choice("layout", {name: name for name in LAYOUTS}, None),
            multiline_identities=arguments.switch("multiline_identities"),
            check_tenant_map=arguments.switch("check_tenant_map", default=True),
            honour_exclusions=arguments.switch("honour_exclusions"),
            merge_doubles=arguments.switch("merge_doubles"),
            twelve_hour=arguments.choice("clock", {"12": True, "24": False}, True),
            keep_outcomes=arguments.switch("keep_outcomes"),
            tags=MetricTags(
                cluster,
                service=arguments.get("service_name", "log-delivery"),
                source=arguments.get("source_name", "dns"),
                prefix=arguments.get("metric_prefix"),
            ),
        )

    @property
    def feed(self) -> Feed:
        return TYPED_FEED if self.log_format == PARQUET else TEXT_FEED

    def schedule(self, job_kind: str, *other_inputs: str) -> str:
        """Return the run name prefix for this configuration and job kind."""
        inputs = (
            self.logs,
            self.log_format,
            self.identities,
            self.tenants,
            str(self.processing_day),
            *other_inputs,
        )
        digest = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:12]
        return f"{job_kind}-{digest}-"
