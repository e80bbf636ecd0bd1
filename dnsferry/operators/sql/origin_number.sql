-- The text column origin_id as a 64-bit integer, or null.
try_cast(regexp_extract(origin_id, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT)
