-- The four metrics of each organisation in the relation "judged".
WITH sizes AS (
    SELECT org_key, sum(length(regexp_replace(${delivery_line}, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))) AS code_units
    FROM ${delivered_rows} GROUP BY org_key
), counts AS (
    SELECT org_key, tenant_id, device_id, count(reason) AS failures, count(*) - count(reason) AS n,
        coalesce(sum(qname_count) FILTER (reason IS NULL), 0) AS lookups
    FROM judged GROUP BY ALL
)
SELECT org_key,
    unnest(['failed.events.count', 'processed.events.count', 'processed.agg_events.count', 'processed.events.sizeMB'])
        AS metric_name,
    tenant_id, device_id,
    unnest([failures, lookups, n, floor(2 * (coalesce(code_units, 0) + n - ceil(n / 1000000)) / 1048576)])::DOUBLE
        AS metric_value
FROM counts LEFT JOIN sizes USING (org_key)
