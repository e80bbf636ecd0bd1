-- One row per distinct Parquet lookup.
SELECT handling, categories, qname, origin_id, max(ts) AS ts, count(qname) AS qname_count FROM dns_logs GROUP BY ALL
