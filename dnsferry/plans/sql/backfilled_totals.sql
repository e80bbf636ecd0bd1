-- What each device has for each day after a backfill.
SELECT part AS delivery_day, tenant_id, device_id, count(*) - count(reason) AS delivered_rows,
    coalesce(sum(qname_count) FILTER (reason IS NULL), 0)::BIGINT AS event_count,
    coalesce(sum(qname_count) FILTER (reason IS NULL AND ${blocked_flag} = 1), 0)::BIGINT AS blocked_events,
    count(reason) AS failed_rows
FROM ${daily_events}
GROUP BY ALL
