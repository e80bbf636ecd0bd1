-- Every distinct lookup with the first and the last day that brought it.
SELECT handling, categories, qname, origin_id, max(ts) AS ts, count(qname) AS qname_count,
    min(${delivery_day}) AS first_day, max(${delivery_day}) AS last_day
FROM dns_logs
GROUP BY ALL
