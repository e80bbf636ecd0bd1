-- What the next identity export does to each key.
WITH winners AS (
    SELECT *
    FROM (SELECT *, 1 AS edition FROM identities UNION ALL BY NAME SELECT *, 2 AS edition FROM identities_next)
    WHERE org_id IS NOT NULL AND origin_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY edition, org_id, origin_id ORDER BY label NULLS LAST, origin_type_id NULLS LAST
    ) = 1
)
SELECT org_id, origin_id,
    CASE
        WHEN o.edition IS NULL THEN 'added'
        WHEN n.edition IS NULL THEN 'removed'
        WHEN o.label IS DISTINCT FROM n.label OR o.origin_type_id IS DISTINCT FROM n.origin_type_id THEN 'changed'
        ELSE 'same'
    END AS change_kind,
    if(change_kind = 'removed', o.label, n.label) AS label,
    if(change_kind = 'removed', o.origin_type_id, n.origin_type_id) AS origin_type_id,
    if(change_kind = 'changed', o.label, NULL) AS old_label,
    if(change_kind = 'changed', o.origin_type_id, NULL) AS old_origin_type_id
FROM (SELECT * FROM winners WHERE edition = 1) AS o
FULL JOIN (SELECT * FROM winners WHERE edition = 2) AS n USING (org_id, origin_id)
