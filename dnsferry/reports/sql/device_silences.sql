-- The stretches of more than six hours without a lookup for a device.
WITH times AS (
    SELECT DISTINCT tenant_id, device_id, ts FROM dns_logs JOIN ${origin_routes} USING (origin_id) WHERE ts IS NOT NULL
), neighbours AS (SELECT *, lead(ts) OVER (PARTITION BY tenant_id, device_id ORDER BY ts) AS next_ts FROM times)
SELECT tenant_id, device_id, ts AS silent_from, silent_until,
    (epoch_us(silent_until) - epoch_us(ts)) // 1000000 AS silent_seconds, next_ts IS NULL AS ongoing
FROM (SELECT *, coalesce(next_ts, (SELECT max(ts) FROM dns_logs)) AS silent_until FROM neighbours)
WHERE epoch_us(silent_until) - epoch_us(ts) > 6 * 3600000000
