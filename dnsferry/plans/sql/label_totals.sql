-- The totals of each label over the delivered events that fit on one line.
SELECT tenant_id, device_id, label, count(*) AS line_count, sum(count_in)::BIGINT AS event_count,
    sum(count_in * blocked)::BIGINT AS blocked_events, count(DISTINCT domain) AS domains
FROM ${delivered_parquet_events}
WHERE NOT regexp_matches(label || domain, '[\r\n]')
GROUP BY ALL
