-- Each record's most specific origin by the built-in order.
WITH ranking AS ${built_in_ranks}
SELECT record_id, status, origin_id, origin_type FROM ${picked_origins}
