-- For each tenant and delivery day, its origins by whether and since when they are active.
WITH active_days AS (SELECT DISTINCT origin_id, ${delivery_day} AS day FROM dns_logs),
states AS (
    SELECT tenant_id, d.day AS delivery_day,
        EXISTS (FROM active_days a WHERE a.origin_id = o.origin_id AND a.day = d.day) AS today,
        EXISTS (FROM active_days a WHERE a.origin_id = o.origin_id AND a.day < d.day) AS earlier
    FROM (SELECT DISTINCT tenant_id, origin_id FROM ${origin_routes}) AS o, (SELECT DISTINCT day FROM active_days) AS d
)
SELECT tenant_id, delivery_day, count(*) AS origins, count(*) FILTER (today) AS active,
    count(*) FILTER (today AND NOT earlier) AS newly_active, count(*) FILTER (earlier AND NOT today) AS lapsed,
    count(*) FILTER (NOT today AND NOT earlier) AS never_active, active / origins AS coverage
FROM states
GROUP BY tenant_id, delivery_day
