-- What each device has after one undisturbed run over the Parquet feed.
SELECT tenant_id, device_id, count(*) - count(reason) AS delivered_rows,
    coalesce(sum(qname_count) FILTER (reason IS NULL), 0)::BIGINT AS event_count, count(reason) AS failed_rows,
    event_count AS metric_events
FROM ${parquet_events}
GROUP BY tenant_id, device_id
