-- The groups of origins that records tie together.
WITH entries AS (SELECT DISTINCT record_id, origin_id FROM ${origin_entries} WHERE origin_id IS NOT NULL),
links AS (SELECT DISTINCT x.origin_id AS a, y.origin_id AS b FROM entries AS x JOIN entries AS y USING (record_id))
SELECT node AS origin_id, component AS group_id, size AS group_size FROM ${components}
