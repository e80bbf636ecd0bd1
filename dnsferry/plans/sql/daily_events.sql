-- The events of the Parquet feed when each delivery day is a run of its own.
WITH run_lookups AS (SELECT *, ${delivery_day} AS part FROM dns_logs), run_identities AS (SELECT * FROM identities)
SELECT * FROM ${run_events}
