-- Each tenant's ten most used base domains.
SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, base_domain)::INTEGER AS place,
    base_domain, count(*) AS lookups, count(*) FILTER (blocked = 1) AS blocked_lookups,
    count(DISTINCT origin_id) AS origins, count(DISTINCT host) AS hosts
FROM ${tenant_lookups}
WHERE base_domain IS NOT NULL
GROUP BY tenant_id, base_domain
QUALIFY place <= 10
