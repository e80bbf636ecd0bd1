-- Each record's preferred origin by the caller's ranking.
WITH ranking AS (SELECT origin_type, granularity FROM origin_ranks)
SELECT * FROM ${picked_origins}
