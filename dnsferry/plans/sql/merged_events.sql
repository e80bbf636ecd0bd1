-- One event per device, label, domain and verdict.
WITH once AS (
    SELECT DISTINCT handling, categories, qname, number, ts, qname_count, tenant_id, device_id,
        coalesce(origin_type_id, 'null') || '|' || coalesce(label, 'null') AS label
    FROM ${parquet_events}
    WHERE reason IS NULL
)
SELECT tenant_id, device_id, label, domain, blocked, ${event_time} AS event_time, event_count
FROM (
    SELECT tenant_id, device_id, label, ${delivered_domain} AS domain, ${blocked_flag} AS blocked, max(ts) AS ts,
        sum(qname_count)::BIGINT AS event_count
    FROM once GROUP BY ALL
)
