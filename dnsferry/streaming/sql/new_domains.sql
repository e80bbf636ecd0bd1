-- The delivery that first brought each tenant each base domain.
SELECT tenant_id, base_domain, batch_hour AS first_batch_hour, count(*) AS lookups,
    count(DISTINCT origin_id) AS origins,
    count(*) FILTER (blocked = 1) > 0 AS any_blocked
FROM ${tenant_lookups}
WHERE base_domain IS NOT NULL
GROUP BY tenant_id, base_domain, batch_hour
QUALIFY row_number() OVER (PARTITION BY tenant_id, base_domain ORDER BY batch_hour) = 1
