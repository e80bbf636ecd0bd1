-- What a run from arguments publishes for each feed: its metrics, or one failure if the tenant map stops it.
WITH formats AS (SELECT unnest(['parquet', 'text']) AS log_format),
tenant_map AS (SELECT count(*) FILTER (${org_number} IS NULL) > 0 AS is_bad FROM org_tenants),
finished AS (
    SELECT 'parquet' AS log_format, metric_name, metric_value, tenant_id, device_id FROM ${org_metrics}
    UNION ALL
    SELECT 'text', metric_name, metric_value, tenant_id, device_id
    FROM (WITH judged AS ${text_events} SELECT * FROM ${metric_rows})
    UNION ALL
    SELECT log_format, 'processed.e2e.sec', NULL, 'all', 'all' FROM formats
), published AS (
    SELECT * FROM finished WHERE NOT (SELECT is_bad FROM tenant_map)
    UNION ALL
    SELECT log_format, 'failures.count', 1, 'all', 'all' FROM formats WHERE (SELECT is_bad FROM tenant_map)
)
SELECT * REPLACE ('dns.logs.' || metric_name AS metric_name),
    'blue' AS cluster_name, 'log-delivery' AS service_name, 'dns' AS source_name
FROM published
