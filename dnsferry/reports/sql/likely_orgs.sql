-- The organisation that the records suggest for each origin without an identity.
WITH exported AS (
    SELECT number, if(count(DISTINCT org_id) = 1, min(org_id), NULL) AS org_id
    FROM (SELECT org_id, ${origin_number} AS number FROM identities) GROUP BY number
), entries AS (SELECT *, ${origin_number} AS number FROM ${origin_entries}),
ballots AS (
    SELECT record_id, first(org_id ORDER BY granularity, place) AS org_id
    FROM entries JOIN exported USING (number) JOIN ${built_in_ranks} USING (origin_type)
    WHERE org_id IS NOT NULL GROUP BY record_id
), strangers AS (
    SELECT DISTINCT record_id, number FROM entries ANTI JOIN exported USING (number) WHERE number IS NOT NULL
)
SELECT number AS origin_id, first(org_id ORDER BY n DESC, org_id) AS org_id, max(n) AS votes,
    sum(n)::BIGINT AS all_votes
FROM (SELECT number, org_id, count(*) AS n FROM strangers JOIN ballots USING (record_id) GROUP BY ALL)
GROUP BY number
