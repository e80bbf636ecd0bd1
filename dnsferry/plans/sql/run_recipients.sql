-- The relation "run_identities" with origin numbers and routes, once per tenant map line.
SELECT *, ${origin_number} AS number FROM run_identities JOIN ${routed_lines} USING (org_id)
