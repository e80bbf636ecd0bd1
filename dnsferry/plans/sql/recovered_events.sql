-- What the next export delivers of the lookups for which the first had no recipient.
WITH run_lookups AS (SELECT *, 0 AS part FROM dns_logs ANTI JOIN ${origin_routes} USING (origin_id)),
run_identities AS (SELECT * FROM identities_next),
judged AS ${run_events}
SELECT * EXCLUDE (part) FROM ${delivered_rows}
