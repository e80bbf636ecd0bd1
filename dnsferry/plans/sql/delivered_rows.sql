-- The delivered fields of those rows of the relation "judged" that don't fail.
SELECT part, org_key, tenant_id, device_id, ${event_time} AS event_time,
    coalesce(origin_type_id, 'null') || '|' || coalesce(label, 'null') AS label,
    qname_count AS count_in, qname_count AS count_out, qname_count AS count_sum,
    ${delivered_domain} AS domain, 53 AS port, ${blocked_flag} AS blocked
FROM judged
WHERE reason IS NULL
