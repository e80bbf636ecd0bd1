-- The threat lookups of each origin and of all origins below it.
WITH RECURSIVE tree AS ${origin_tree},
sources AS (
    SELECT origin_id, count(*) AS threats FROM origin_records JOIN ${most_granular_origins} USING (record_id)
    WHERE handling IN ('botnet', 'malware', 'phish', 'security') GROUP BY origin_id
), lifted AS (
    SELECT origin_id, origin_id AS source, threats FROM sources
    UNION ALL
    SELECT parent_id, source, threats FROM lifted JOIN tree USING (origin_id)
)
SELECT origin_id, type_rank, parent_id, coalesce(sum(threats) FILTER (source = origin_id), 0)::BIGINT AS own_threats,
    sum(threats)::BIGINT AS subtree_threats, count(*) AS affected_origins
FROM lifted JOIN tree USING (origin_id)
GROUP BY origin_id, type_rank, parent_id
