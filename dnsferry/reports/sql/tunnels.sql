-- The origins that send many long names to one base domain.
WITH named AS (
    SELECT origin_id, base_domain, host, count(*) AS n, count(*) FILTER (qtype = 16) AS txt
    FROM ${described_lookups} WHERE origin_id IS NOT NULL AND host IS NOT NULL GROUP BY ALL
)
SELECT origin_id, base_domain, count(*) AS hosts, sum(length(host) - length(base_domain))::BIGINT AS payload_chars,
    sum(n)::BIGINT AS lookups, sum(txt)::BIGINT AS txt_lookups
FROM named
GROUP BY origin_id, base_domain
HAVING hosts >= 20 AND payload_chars >= 30 * hosts
