-- The ten-minute windows in which an origin asked for at least ten nonexistent hosts.
SELECT origin_id, to_timestamp(300 * slot) AS window_start, count(DISTINCT host) AS hosts, count(*) AS lookups
FROM (
    SELECT origin_id, host, floor(epoch_us(ts) / 300000000) - unnest([0, 1]) AS slot
    FROM ${described_lookups}
    WHERE handling = 'nxdomain' AND origin_id IS NOT NULL AND host IS NOT NULL AND ${hours_late} <= 6
)
GROUP BY origin_id, slot
HAVING hosts >= 10
