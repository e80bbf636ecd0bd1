-- Each tenant map line with the key and route of its organisation.
SELECT org_id, org_key, coalesce(r.tenant_id, 'unknown') AS tenant_id,
    coalesce(r.device_id, org_key::VARCHAR) AS device_id
FROM (SELECT org_id, coalesce(${org_number}, 0) AS org_key FROM org_tenants)
LEFT JOIN ${first_routes} AS r USING (org_key)
