-- Each day's raw lookups by what one run does with them.
WITH known AS (SELECT DISTINCT ${origin_number} AS origin_id, true AS is_known FROM identities),
matched AS (SELECT origin_id, sum(copies) AS matches FROM ${origin_routes} GROUP BY origin_id),
grouped AS (SELECT *, max(ts) OVER (PARTITION BY handling, categories, qname, origin_id) AS group_ts FROM dns_logs)
SELECT ${delivery_day} AS delivery_day,
    CASE
        WHEN origin_id IS NULL THEN 'no_origin'
        WHEN is_known IS NULL THEN 'no_identity'
        WHEN matches IS NULL THEN 'not_subscribed'
        WHEN group_ts IS NULL OR qname IS NULL OR ${blocked_flag} IS NULL THEN 'failed'
        ELSE 'delivered'
    END AS fate,
    count(*) AS lookups, coalesce(sum(matches), 0)::BIGINT AS copies
FROM grouped LEFT JOIN known USING (origin_id) LEFT JOIN matched USING (origin_id)
GROUP BY ALL
