-- The key and route of each organisation text in the identity export.
SELECT org_id, org_key, coalesce(r.tenant_id, 'unknown') AS tenant_id,
    coalesce(r.device_id, org_key::VARCHAR) AS device_id,
    r.tenant_id IS NOT NULL AS routed, identity_rows
FROM (SELECT org_id, coalesce(${org_number}, 0) AS org_key, count(*) AS identity_rows FROM identities GROUP BY org_id)
LEFT JOIN ${first_routes} AS r USING (org_key)
