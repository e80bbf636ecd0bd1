-- The verdict and the traffic of each handling and state of the categories.
SELECT handling,
    CASE WHEN categories IS NULL THEN 'missing' WHEN list_contains(categories, 151) THEN 'with_151'
        ELSE 'without_151' END
        AS category_state,
    ${blocked_flag} AS blocked, count(*) AS lookups, count(DISTINCT origin_id) AS origins
FROM dns_logs
GROUP BY ALL
