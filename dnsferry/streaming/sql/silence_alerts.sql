-- The deliveries after which a device's latest lookup is first over six hours old, and those that end this.
WITH lookups AS (SELECT origin_id, ts, batch_hour + INTERVAL 60 MINUTES AS delivery_end FROM dns_logs),
heard AS (
    SELECT tenant_id, device_id, delivery_end, max(ts) AS ts
    FROM lookups JOIN ${origin_routes} USING (origin_id) WHERE ts < delivery_end GROUP BY ALL
), verdicts AS (
    SELECT tenant_id, device_id, judged_at, max(ts) AS last_ts,
        epoch_us(judged_at) - epoch_us(max(ts)) > 21600000000 AS silent
    FROM heard JOIN (SELECT DISTINCT delivery_end AS judged_at FROM lookups) ON delivery_end <= judged_at
    GROUP BY tenant_id, device_id, judged_at
)
SELECT tenant_id, device_id, judged_at AS raised_at, last_ts,
    min(judged_at) FILTER (NOT silent) OVER (PARTITION BY tenant_id, device_id ORDER BY judged_at DESC) AS cleared_at
FROM verdicts
QUALIFY silent AND NOT lag(silent, 1, false) OVER (PARTITION BY tenant_id, device_id ORDER BY judged_at)
