-- What the main job quarantines from the Parquet feed.
SELECT org_key, tenant_id || '_failed' AS failed_tenant, device_id, reason, ts, handling, categories, qname,
    origin_type_id, origin_id, label, qname_count
FROM ${parquet_events}
WHERE reason IS NOT NULL
