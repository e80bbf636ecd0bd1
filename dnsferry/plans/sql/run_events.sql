-- The enriched events of the relation "run_lookups", each with the reason if it fails.
-- Every value of its column "part" is a run of its own.
SELECT *, CASE
    WHEN ts IS NULL THEN 'no_time'
    WHEN qname IS NULL THEN 'no_qname'
    WHEN categories IS NULL AND handling IN ('url-proxy', 'url-proxy-https') THEN 'no_categories'
END AS reason
FROM (
    SELECT part, handling, categories, qname, origin_id AS number, max(ts) AS ts, count(qname) AS qname_count
    FROM run_lookups GROUP BY ALL
)
JOIN ${run_recipients} USING (number)
