-- The events of one run over the whole text feed.
WITH run_lookups AS (SELECT *, 0 AS part FROM ${text_lookups}), run_identities AS (SELECT * FROM identities)
SELECT * FROM ${text_run_events}
