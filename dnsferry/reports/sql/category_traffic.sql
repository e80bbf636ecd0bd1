-- Each tenant's traffic by category.
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id) AS total, list_distinct(categories) AS kinds FROM ${tenant_lookups}
)
SELECT tenant_id, category, count(*) AS lookups, count(*) FILTER (blocked = 1) AS blocked_lookups,
    count(DISTINCT origin_id) AS origins, count(*) / max(total) AS traffic_share
FROM (SELECT *, unnest(if(len(kinds) > 0, kinds, [NULL])) AS category FROM listed)
GROUP BY tenant_id, category
