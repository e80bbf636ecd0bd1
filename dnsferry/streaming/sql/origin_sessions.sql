-- Each origin's runs of lookups without a pause of more than 30 minutes.
WITH paused AS (
    SELECT origin_id, ts, blocked,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY origin_id ORDER BY ts) > 1800000000 AS after_pause
    FROM ${described_lookups}
    WHERE origin_id IS NOT NULL AND ${hours_late} <= 24
), numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY origin_id ORDER BY ts) AS nth FROM paused)
SELECT origin_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lookups,
    count(*) FILTER (blocked = 1) AS blocked_lookups
FROM numbered
GROUP BY origin_id, nth
