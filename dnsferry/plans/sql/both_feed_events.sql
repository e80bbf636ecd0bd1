-- What one run over both feeds delivers, with the share of each event that came as text.
WITH converted AS ${converted_lookups},
run_lookups AS (SELECT *, 0 AS part FROM dns_logs UNION ALL BY NAME SELECT *, 0 AS part FROM converted),
run_identities AS (SELECT * FROM identities),
text_counts AS (SELECT handling, categories, qname, origin_id, count(*) AS lookups FROM converted GROUP BY ALL),
judged AS (
    SELECT e.* REPLACE (coalesce(t.lookups, 0) AS part)
    FROM ${run_events} AS e
    LEFT JOIN text_counts AS t ON t.origin_id = e.number AND t.qname = e.qname
        AND t.handling IS NOT DISTINCT FROM e.handling AND t.categories IS NOT DISTINCT FROM e.categories
)
SELECT * EXCLUDE (part), part AS text_count FROM ${delivered_rows}
