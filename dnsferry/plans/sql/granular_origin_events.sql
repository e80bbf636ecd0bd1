-- What the records with several origins deliver under the most specific one.
WITH run_lookups AS (
    SELECT ts, handling, categories, qname, ${origin_number} AS origin_id, 0 AS part
    FROM origin_records JOIN ${most_granular_origins} USING (record_id)
),
run_identities AS (SELECT * FROM identities),
judged AS ${run_events}
SELECT * EXCLUDE (part) FROM ${delivered_rows}
