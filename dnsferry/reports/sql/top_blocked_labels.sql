-- The ten labels with the most blocked events on each device.
WITH domains AS (
    SELECT tenant_id, device_id, label, domain, sum(count_in) AS total, sum(count_in * blocked) AS blocks
    FROM ${delivered_parquet_events} GROUP BY ALL
)
SELECT tenant_id, device_id,
    row_number() OVER (PARTITION BY tenant_id, device_id ORDER BY sum(blocks) DESC, label)::INTEGER AS place,
    label, sum(total)::BIGINT AS event_count, sum(blocks)::BIGINT AS blocked_events,
    first(domain ORDER BY blocks DESC, domain) AS top_domain
FROM domains
GROUP BY tenant_id, device_id, label
HAVING sum(blocks) > 0
QUALIFY place <= 10
