-- The route on the first line of each organisation number.
SELECT org_key, coalesce(tenant_id, 'null') AS tenant_id, coalesce(device_id, 'null') AS device_id
FROM (SELECT *, ${org_number} AS org_key FROM org_tenants)
WHERE org_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_key ORDER BY line_no) = 1
