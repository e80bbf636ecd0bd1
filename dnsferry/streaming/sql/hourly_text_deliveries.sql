-- What the text feed delivers, one delivery after another.
WITH run_lookups AS (SELECT *, batch_hour AS part FROM ${text_lookups}),
run_identities AS (SELECT * FROM identities),
judged AS ${text_run_events}
SELECT part AS batch_hour, * EXCLUDE (part) FROM ${delivered_rows}
