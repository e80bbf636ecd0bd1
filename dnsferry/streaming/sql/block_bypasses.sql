-- The blocks that a pass follows within ten minutes.
WITH verdicts AS (
    SELECT DISTINCT origin_id, base_domain, ts, blocked FROM ${described_lookups} WHERE ${hours_late} <= 6
)
SELECT origin_id, base_domain, b.ts AS blocked_ts, min(p.ts) AS first_pass_ts, count(*) AS passes
FROM verdicts AS b JOIN verdicts AS p USING (origin_id, base_domain)
WHERE b.blocked = 1 AND p.blocked = 0 AND epoch_us(p.ts) - epoch_us(b.ts) BETWEEN 1 AND 600000000
GROUP BY ALL
