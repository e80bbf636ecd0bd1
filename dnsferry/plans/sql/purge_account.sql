-- What purging the excluded organisations does to an archive of all enriched events.
SELECT org_id, excluded, rows_before, if(excluded, 0, rows_before) AS rows_after,
    if(excluded, lookups, 0) AS lookups_removed
FROM (
    SELECT org_id, coalesce(org_id IN (SELECT org_id FROM excluded_orgs), false) AS excluded,
        count(*) AS rows_before, sum(qname_count)::BIGINT AS lookups
    FROM ${enriched_parquet_events} GROUP BY org_id
)
