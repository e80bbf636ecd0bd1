-- Each origin's place in the tree from devices up to networks.
WITH RECURSIVE entries AS (
    SELECT DISTINCT record_id, origin_id, min(granularity) OVER (PARTITION BY origin_id) AS type_rank
    FROM ${origin_entries} JOIN ${built_in_ranks} USING (origin_type)
    WHERE origin_id IS NOT NULL
), parents AS (
    SELECT x.origin_id, x.type_rank, y.origin_id AS parent_id
    FROM entries AS x LEFT JOIN entries AS y ON x.record_id = y.record_id AND y.type_rank > x.type_rank
    GROUP BY x.origin_id, x.type_rank, y.origin_id, y.type_rank
    QUALIFY row_number() OVER (PARTITION BY x.origin_id ORDER BY y.type_rank NULLS LAST, count(*) DESC, y.origin_id) = 1
), climbs AS (
    SELECT origin_id, origin_id AS ancestor, 0 AS steps FROM parents
    UNION ALL
    SELECT c.origin_id, p.parent_id, steps + 1
    FROM climbs AS c JOIN parents AS p ON p.origin_id = c.ancestor WHERE p.parent_id IS NOT NULL
)
SELECT origin_id, type_rank, parent_id, root_id, depth, descendants
FROM parents
JOIN (SELECT origin_id, arg_max(ancestor, steps) AS root_id, max(steps) AS depth FROM climbs GROUP BY ALL)
    USING (origin_id)
JOIN (SELECT ancestor AS origin_id, count(*) - 1 AS descendants FROM climbs GROUP BY ancestor) USING (origin_id)
