-- Collapsed Parquet lookups with their subscribed identities.
SELECT ts, handling, categories, qname, org_id, origin_type_id, i.origin_id, label, qname_count
FROM ${collapsed_lookups} AS e
JOIN (SELECT *, ${origin_number} AS number FROM ${subscribed_identities}) AS i ON e.origin_id = i.number
