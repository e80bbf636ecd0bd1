-- Each Parquet lookup with its host, base domain, verdict, threat mark and delivery day.
SELECT dns_logs.*, host, base_domain, ${blocked_flag} AS blocked, ${delivery_day} AS delivery_day,
    coalesce(handling IN ('botnet', 'malware', 'phish', 'security'), false) AS threat
FROM dns_logs LEFT JOIN ${name_dictionary} USING (qname)
