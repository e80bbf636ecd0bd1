-- What the Parquet feed delivers, one delivery after another.
WITH run_identities AS (SELECT * FROM identities), judged AS ${hourly_events}
SELECT part AS batch_hour, * EXCLUDE (part) FROM ${delivered_rows}
