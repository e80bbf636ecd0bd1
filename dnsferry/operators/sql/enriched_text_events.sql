-- Collapsed text lookups with their subscribed identities.
SELECT stamp, handling, mask, qname, org_id, origin_type_id, i.origin_id, label, qname_count
FROM (
    SELECT handling, mask, qname, origin_id, max(stamp) AS stamp, count(qname) AS qname_count
    FROM ${text_lookups} GROUP BY ALL
) AS e
JOIN (SELECT *, ${origin_number} AS number FROM ${subscribed_identities}) AS i ON e.origin_id = i.number
