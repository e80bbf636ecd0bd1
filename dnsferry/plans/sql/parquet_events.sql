-- The events of one run over the whole Parquet feed.
WITH run_lookups AS (SELECT *, 0 AS part FROM dns_logs), run_identities AS (SELECT * FROM identities)
SELECT * FROM ${run_events}
