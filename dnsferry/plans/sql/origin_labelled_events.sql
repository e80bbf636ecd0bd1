-- What both feeds deliver when labels are origin ids.
WITH judged AS (
    SELECT * REPLACE (['parquet', origin_id] AS part) FROM ${parquet_events}
    UNION ALL BY NAME
    SELECT * REPLACE (['text', origin_id] AS part) FROM ${text_events}
)
SELECT part[1] AS log_format, * EXCLUDE (part) REPLACE (part[2] AS label) FROM ${delivered_rows}
