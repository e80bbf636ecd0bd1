-- The column org_id as a 32-bit integer, or null.
CASE WHEN regexp_full_match(org_id, '[+-]?[0-9]+') THEN try_cast(org_id AS INTEGER) END
