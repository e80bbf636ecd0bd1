"""Report entry points, each reading its input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsferry.operators import events, routing
from dnsferry.reports import adoption, exports, quality, sketches, threats, traffic
from dnsferry.sources.directory import read_identities, read_tenant_map
from dnsferry.sources.landing import LandingZone
from dnsferry.sources.tables import Tables


def validate_tenant_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tenant map CSV file before a run and save the lines with problems."""
    landing = LandingZone(spark, data_dir)
    problems = quality.find_tenant_map_problems(
        read_tenant_map(spark, landing.tenant_map()), landing.tables["identities"]
    )
    line_mapping = landing.tenant_lines().select("file_line", "line_no")
    findings = problems.withColumnRenamed("line_no", "file_line").join(
        line_mapping, "file_line"
    )
    return landing.workspace.save(
        findings.select("line_no", "problem", "org_id"), "report"
    )


def validate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the identity export CSV files before a run and save the rows with problems."""
    landing = LandingZone(spark, data_dir)
    identities = read_identities(spark, landing.identities(), multiline=True)
    return landing.workspace.save(quality.find_identity_problems(identities), "report")


def reconcile_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw lookup counts by outcome: delivered, failed or dropped because no recipient matches."""
    tables = Tables(spark, data_dir)
    return quality.count_lookups_by_outcome(
        tables["dns_logs"], tables["identities"], tables["org_tenants"]
    )


def unmatched_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins that send lookups but are missing from the identity export."""
    tables = Tables(spark, data_dir)
    return quality.find_origins_without_identity(
        tables["dns_logs"], tables["identities"], tables["identities_next"]
    )


def suggest_origin_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an organisation for origins without an identity, based on co-occurring known origins."""
    tables = Tables(spark, data_dir)
    return exports.infer_origin_orgs(tables["origin_records"], tables["identities"])


def preview_export_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the traffic gained, lost and relabelled per device before the next export is applied."""
    tables = Tables(spark, data_dir)
    current = routing.recipients(tables["identities"], tables["org_tenants"])
    upcoming = routing.recipients(tables["identities_next"], tables["org_tenants"])
    return exports.compute_export_impact(tables["dns_logs"], current, upcoming)


def log_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each hourly batch of both feeds."""
    tables = Tables(spark, data_dir)
    return quality.compute_batch_quality(tables["dns_logs"], tables["dns_log_lines"])


def category_mask_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category loss in the text feed caused by decoding ignoring a mask's two leading bits."""
    return quality.compute_mask_loss(Tables(spark, data_dir)["dns_log_lines"])


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivered volume at device, tenant and service level, for billing and capacity planning."""
    return traffic.aggregate_usage_by_scope(_compute_outcomes(Tables(spark, data_dir)))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over six hours in which a device received no lookups, which may indicate a broken feed."""
    tables = Tables(spark, data_dir)
    return traffic.find_inactivity_gaps(
        tables["dns_logs"],
        routing.map_origins_to_devices(tables["identities"], tables["org_tenants"]),
    )


def tenant_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tenant's hourly traffic time series, which can't be derived from its aggregated deliveries."""
    tables = Tables(spark, data_dir)
    return traffic.aggregate_hourly_traffic(tables["dns_logs"], tables.origin_tenants())


def tenant_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a tenant's lookups exceed five times its hourly mean over the previous 24 hours."""
    return traffic.detect_spikes(tenant_hourly_traffic(spark, data_dir))


def deployment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, lapsed and never active origins per tenant and day."""
    tables = Tables(spark, data_dir)
    return adoption.compute_coverage(tables["dns_logs"], tables.origin_tenants())


def rank_domain_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts and parent domains by distinct clients per day and save the result."""
    tables = Tables(spark, data_dir)
    return tables.workspace.save(
        adoption.rank_by_popularity(tables["dns_logs"], tables.workspace), "popularity"
    )


def top_domains_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's ten most queried base domains."""
    tables = Tables(spark, data_dir)
    return traffic.get_top_domains(tables["dns_logs"], tables.origin_tenants())


def top_blocked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users or machines with the most blocked events in each device's delivery."""
    return traffic.get_top_blocked_labels(_compute_outcomes(Tables(spark, data_dir)))


def category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tenant's total and blocked lookups by content and threat category."""
    tables = Tables(spark, data_dir)
    return traffic.aggregate_category_traffic(
        tables["dns_logs"], tables.origin_tenants()
    )


def exposure_before_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins that reached a malicious host before the service began to block it."""
    tables = Tables(spark, data_dir)
    return threats.find_exposures(tables["dns_logs"], tables.workspace)


def periodic_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins that query a host at regular intervals, which may indicate malware beaconing."""
    return threats.detect_beaconing(Tables(spark, data_dir)["dns_logs"])


def tunnel_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins that may be exfiltrating data through DNS tunnelling."""
    return threats.detect_dns_tunnels(Tables(spark, data_dir)["dns_logs"])


def lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible typosquatting: domains at edit distance 1 from any of the 100 most popular domains."""
    tables = Tables(spark, data_dir)
    return threats.find_lookalike_domains(tables["dns_logs"], tables.workspace)


def approx_tenant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's distinct hosts and client IPs from stored daily sketches."""
    tables = Tables(spark, data_dir)
    daily_sketches = sketches.build_daily_reach_sketches(
        tables["dns_logs"], tables.origin_tenants()
    )
    return sketches.estimate_reach(tables.workspace.save(daily_sketches, "summaries"))


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter hosts without keeping a count for every host."""
    return sketches.find_heavy_hitter_hosts(Tables(spark, data_dir)["dns_logs"])


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log delivery lag per resolver, for setting schedules and late-data thresholds."""
    return sketches.estimate_delivery_lag(Tables(spark, data_dir)["dns_logs"])


def _compute_outcomes(tables: Tables) -> DataFrame:
    return events.outcomes_of(tables["dns_logs"], tables.recipients())
