-- The quarantined events that a replay delivers, with the reason for which they had failed.
WITH arrivals AS (SELECT handling, categories, qname, origin_id, max(batch_hour) AS latest FROM dns_logs GROUP BY ALL),
judged AS (
    SELECT e.* REPLACE (
        coalesce(e.ts, a.latest) AS ts, coalesce(e.categories, []) AS categories, e.reason AS part, NULL AS reason
    )
    FROM ${parquet_events} AS e
    JOIN arrivals AS a ON a.origin_id = e.number AND a.qname = e.qname
        AND a.handling IS NOT DISTINCT FROM e.handling AND a.categories IS NOT DISTINCT FROM e.categories
    WHERE e.reason IS NOT NULL
)
SELECT * EXCLUDE (part), part AS reason FROM ${delivered_rows}
