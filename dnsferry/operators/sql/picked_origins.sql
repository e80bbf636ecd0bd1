-- Each record's preferred origin by the relation "ranking".
WITH entries AS (
    SELECT *, bool_and(granularity IS NOT NULL) OVER (PARTITION BY record_id) AS all_known
    FROM ${origin_entries} LEFT JOIN ranking USING (origin_type)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY granularity, place) = 1
)
SELECT record_id,
    CASE WHEN coalesce(len(origins), 0) = 0 THEN 'empty' WHEN all_known THEN 'ok'
        ELSE 'unknown_origin_type' END AS status,
    origin_id, origin_type, granularity
FROM origin_records LEFT JOIN (SELECT * FROM entries WHERE all_known) USING (record_id)
