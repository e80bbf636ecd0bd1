-- What the main job delivers when it honours the exclusion list.
WITH run_lookups AS (SELECT *, 0 AS part FROM dns_logs),
run_identities AS (SELECT DISTINCT * FROM identities ANTI JOIN excluded_orgs USING (org_id)),
judged AS ${run_events}
SELECT * EXCLUDE (part) FROM ${delivered_rows}
