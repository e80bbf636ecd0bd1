-- The origins of the logs that the identity export lacks.
SELECT origin_id, count(*) AS lookups, count(*) FILTER (${blocked_flag} = 1) AS blocked_lookups,
    min(ts) AS first_ts, max(ts) AS last_ts,
    coalesce(origin_id IN (SELECT ${origin_number} FROM identities_next), false) AS in_next_export
FROM dns_logs ANTI JOIN (SELECT ${origin_number} AS number FROM identities) ON origin_id = number
WHERE origin_id IS NOT NULL
GROUP BY origin_id
