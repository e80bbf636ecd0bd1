-- The origins that ask for a host on a steady timer.
WITH times AS (
    SELECT DISTINCT origin_id, host, ts FROM ${described_lookups}
    WHERE origin_id IS NOT NULL AND host IS NOT NULL AND ts IS NOT NULL
), spaced AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY origin_id, host ORDER BY ts) AS gap FROM times
), periods AS (
    SELECT origin_id, host, list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS period FROM spaced GROUP BY ALL
)
SELECT origin_id, host, count(gap) AS gaps, count(*) FILTER (10 * abs(gap - period) <= period) AS steady_gaps,
    period / 1000000 AS period_seconds, min(ts) AS first_ts, max(ts) AS last_ts
FROM spaced JOIN periods USING (origin_id, host)
GROUP BY origin_id, host, period
HAVING gaps >= 10 AND period >= 30000000 AND 5 * steady_gaps >= 4 * gaps
