-- Each organisation's daily totals over its hourly runs.
WITH run_identities AS (SELECT * FROM identities)
SELECT ${delivery_day} AS delivery_day, org_key, tenant_id, device_id, count(reason) AS failed_rows,
    count(*) - count(reason) AS delivered_rows,
    coalesce(sum(qname_count) FILTER (reason IS NULL), 0)::BIGINT AS event_count,
    count(DISTINCT batch_hour) AS deliveries, max(batch_hour) AS last_batch_hour
FROM (SELECT *, part AS batch_hour FROM ${hourly_events})
GROUP BY ALL
