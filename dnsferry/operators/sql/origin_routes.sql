-- Where each origin is delivered, and how often.
SELECT *, count(DISTINCT tenant_id) OVER (PARTITION BY origin_id) AS tenant_count
FROM (
    SELECT number AS origin_id, tenant_id, device_id, count(*) AS copies
    FROM (SELECT org_id, ${origin_number} AS number FROM identities) JOIN ${routed_lines} USING (org_id)
    WHERE number IS NOT NULL
    GROUP BY ALL
)
