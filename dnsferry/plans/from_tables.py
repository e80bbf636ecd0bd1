"""Build delivery jobs from a directory of tables, with their inputs and output in a workspace."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import Any

from dnsferry.plans.config import PARQUET, RunConfig
from dnsferry.plans.delivery import DeliveryJob
from dnsferry.sources.landing import LandingZone
from dnsferry.storage.deliveries import DeliveryStore

# Queries that return the processing day use this fixed date to keep their results deterministic.
FIXED_DAY = date(2024, 3, 14)


def job_over(
    landing: LandingZone,
    logs: str = "dns_logs",
    identities: str = "identities",
    **choices: Any,
) -> DeliveryJob:
    """Create a job that reads the named tables as files. `choices` sets additional `RunConfig` fields."""
    log_format = "text" if logs == "dns_log_lines" else PARQUET
    input_paths = landing.files(logs, identities, "org_tenants")
    return create_delivery_job(
        landing,
        RunConfig(
            *input_paths, landing.workspace.new_path("output"), log_format, **choices
        ),
    )


def create_delivery_job(landing: LandingZone, config: RunConfig) -> DeliveryJob:
    """Create a job over a landing zone. Its output shares the workspace, so replaced files can be deleted immediately."""
    store = DeliveryStore(
        landing.spark, config.output, landing.workspace.discard, config.layout
    )
    return DeliveryJob(landing.spark, replace(config, multiline_identities=True), store)
