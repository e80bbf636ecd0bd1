-- Each timely lookup once, with its earliest delivery.
SELECT ts, handling, categories, qname, origin_id, client_ip, qtype, resolver, min(batch_hour) AS batch_hour
FROM dns_logs
WHERE ${hours_late} <= 48
GROUP BY ALL
