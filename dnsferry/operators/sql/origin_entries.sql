-- One row per entry of a record's list of origins.
SELECT record_id, place, entry.origin_id AS origin_id, entry.origin_type AS origin_type
FROM (SELECT record_id, unnest(origins) AS entry, generate_subscripts(origins, 1) AS place FROM origin_records)
