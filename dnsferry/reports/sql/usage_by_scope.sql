-- The delivered volume of each device, each tenant and the whole service.
SELECT CASE grouping(e.tenant_id, e.device_id) WHEN 0 THEN 'device' WHEN 1 THEN 'tenant' ELSE 'all' END AS scope,
    coalesce(e.tenant_id, 'all') AS tenant_id, coalesce(e.device_id, 'all') AS device_id,
    count(DISTINCT org_key) AS orgs, count(DISTINCT domain) AS domains, count(*) AS delivered_rows,
    sum(count_in)::BIGINT AS event_count, sum(strlen(${delivery_line}))::BIGINT AS text_bytes,
    event_count / delivered_rows AS collapse_ratio
FROM ${delivered_parquet_events} AS e
GROUP BY ROLLUP (e.tenant_id, e.device_id)
HAVING count(*) > 0
