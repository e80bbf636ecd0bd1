-- The hours with more than five times the mean of the 24 before them.
WITH hourly AS (SELECT *, epoch_us(hour_start) // 3600000000 AS n FROM ${hourly_traffic}),
compared AS (
    SELECT tenant_id, hour_start, lookups,
        (SELECT coalesce(sum(p.lookups), 0) FROM hourly AS p
         WHERE p.tenant_id = h.tenant_id AND p.n BETWEEN h.n - 24 AND h.n - 1)::BIGINT AS prior_lookups
    FROM hourly AS h
    WHERE n >= 24 + (SELECT min(p.n) FROM hourly AS p WHERE p.tenant_id = h.tenant_id)
)
SELECT *, 24 * lookups / nullif(prior_lookups, 0) AS ratio
FROM compared
WHERE lookups >= 30 AND 24 * lookups > 5 * prior_lookups
