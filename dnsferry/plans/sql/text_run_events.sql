-- The same as run_events, for text lookups: stamps and masks are judged after collapsing.
SELECT *, CASE
    WHEN categories IS NULL THEN 'bad_mask'
    WHEN ts IS NULL THEN 'bad_stamp'
    WHEN qname IS NULL THEN 'no_qname'
END AS reason
FROM (
    SELECT *, ${stamp_time} AS ts
    FROM (
        SELECT part, handling, mask, categories, qname, origin_id AS number, max(stamp) AS stamp,
            count(qname) AS qname_count
        FROM run_lookups GROUP BY ALL
    )
)
JOIN ${run_recipients} USING (number)
