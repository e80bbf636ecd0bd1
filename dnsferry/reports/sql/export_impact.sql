-- What each device gains, loses and sees relabelled with the next identity export.
WITH both_exports AS (
    SELECT *, 1 AS edition FROM (WITH run_identities AS (FROM identities) FROM ${run_recipients})
    UNION ALL
    SELECT *, 2 FROM (WITH run_identities AS (FROM identities_next) FROM ${run_recipients})
), labels AS (
    SELECT number, tenant_id, device_id,
        list_sort(list(DISTINCT shown) FILTER (edition = 1)) AS earlier,
        list_sort(list(DISTINCT shown) FILTER (edition = 2)) AS later
    FROM (SELECT *, coalesce(origin_type_id, 'null') || '|' || coalesce(label, 'null') AS shown FROM both_exports)
    GROUP BY ALL
)
SELECT tenant_id, device_id, count(earlier) AS lookups_before, count(*) FILTER (earlier IS NULL) AS lookups_gained,
    count(*) FILTER (later IS NULL) AS lookups_lost, count(*) FILTER (earlier <> later) AS lookups_relabelled,
    count(DISTINCT number) FILTER (earlier IS NULL) AS origins_gained,
    count(DISTINCT number) FILTER (later IS NULL) AS origins_lost
FROM labels JOIN dns_logs ON origin_id = number
GROUP BY ALL
