-- How each campaign of several domains reached each tenant.
SELECT campaign, tenant_id, count(*) AS lookups, count(DISTINCT origin_id) AS victims,
    count(DISTINCT base_domain) AS domains, min(ts) AS first_ts, max(ts) AS last_ts,
    first(origin_id ORDER BY ts, origin_id) FILTER (ts IS NOT NULL) AS first_victim
FROM ${tenant_lookups} JOIN ${campaigns} USING (base_domain)
WHERE threat AND campaign_domains > 1
GROUP BY campaign, tenant_id
