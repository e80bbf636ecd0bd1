-- Each raw name with its domain, host and base domain.
WITH domains AS (
    SELECT qname, ${delivered_domain} AS domain, count(*) AS lookups
    FROM dns_logs WHERE qname IS NOT NULL GROUP BY qname
), hosts AS (
    SELECT *,
        nullif(trim(translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '. '), '') AS host
    FROM domains
)
SELECT qname, domain, host, regexp_extract(host, '([^.]*\.)?[^.]*$') AS base_domain, lookups FROM hosts
