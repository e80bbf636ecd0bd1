-- Each tenant's lookups by hour.
SELECT tenant_id, to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(ts))))) AS hour_start,
    count(*) AS lookups, count(*) FILTER (blocked = 1) AS blocked_lookups, count(DISTINCT origin_id) AS origins,
    blocked_lookups / count(*) AS blocked_share
FROM ${tenant_lookups}
WHERE ts IS NOT NULL
GROUP BY tenant_id, hour_start
