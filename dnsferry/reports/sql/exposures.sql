-- The lookups that got through to a host before it was flagged.
WITH flagged AS (
    SELECT *, min(ts) FILTER (threat) OVER (PARTITION BY host) AS flagged_ts
    FROM ${described_lookups} WHERE host IS NOT NULL
)
SELECT origin_id, host, flagged_ts, count(*) AS exposures, min(ts) AS first_ts, max(ts) AS last_ts
FROM flagged
WHERE origin_id IS NOT NULL AND ts < flagged_ts AND blocked = 0
GROUP BY ALL
