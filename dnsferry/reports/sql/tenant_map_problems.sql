-- The problems of each tenant map line.
WITH numbered AS (SELECT line_no, org_id, tenant_id, device_id, ${org_number} AS number FROM org_tenants),
firsts AS (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY number ORDER BY line_no) = 1)
SELECT line_no, 'bad_org_id' AS problem, org_id FROM numbered WHERE number IS NULL
UNION ALL
SELECT l.line_no, 'repeated_org', l.org_id
FROM numbered AS l JOIN firsts AS f USING (number) WHERE f.line_no < l.line_no
UNION ALL
SELECT l.line_no, 'conflicting_route', l.org_id FROM numbered AS l JOIN firsts AS f USING (number)
WHERE f.tenant_id IS DISTINCT FROM l.tenant_id OR f.device_id IS DISTINCT FROM l.device_id
UNION ALL
SELECT line_no, 'missing_route', org_id FROM numbered WHERE tenant_id IS NULL OR device_id IS NULL
UNION ALL
SELECT DISTINCT l.line_no, 'shared_device', l.org_id
FROM numbered AS l JOIN numbered AS other USING (tenant_id, device_id) WHERE l.number <> other.number
UNION ALL
SELECT line_no, 'no_identities', org_id FROM numbered ANTI JOIN identities USING (org_id)
