-- The size and the defects of each hourly delivery.
WITH both_feeds AS (
    SELECT 'parquet' AS log_format, batch_hour, ts, origin_id, qname, categories,
        row_number() OVER (PARTITION BY dns_logs) AS nth_copy
    FROM dns_logs
    UNION ALL
    SELECT 'text', batch_hour, ts, origin_id, qname, categories, row_number() OVER (PARTITION BY line, batch_hour)
    FROM ${text_lookups}
)
SELECT log_format, batch_hour, count(*) AS row_count, count(*) FILTER (nth_copy > 1) AS repeated_rows,
    count(*) - count(ts) AS bad_time, count(*) - count(origin_id) AS bad_origin, count(*) - count(qname) AS bad_qname,
    count(*) - count(categories) AS bad_categories,
    count(*) FILTER (epoch_us(batch_hour) - epoch_us(ts) > 3600000000) AS late_rows
FROM both_feeds
GROUP BY ALL
