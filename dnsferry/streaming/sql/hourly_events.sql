-- The events of the Parquet feed when each delivery is a run of its own, by the relation "run_identities".
WITH run_lookups AS (SELECT *, batch_hour AS part FROM dns_logs)
SELECT * FROM ${run_events}
