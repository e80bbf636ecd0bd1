-- What the main job quarantines from the text feed.
SELECT org_key, tenant_id || '_failed' AS failed_tenant, device_id, reason, stamp, handling, mask, qname,
    origin_type_id, origin_id, label, qname_count
FROM ${text_events}
WHERE reason IS NOT NULL
