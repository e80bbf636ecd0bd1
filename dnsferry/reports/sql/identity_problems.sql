-- The problems of each distinct identity row.
WITH counted AS (
    SELECT org_id, origin_id, label, origin_type_id, count(*) AS copies, ${origin_number} AS number
    FROM identities GROUP BY org_id, origin_id, label, origin_type_id
), spread AS (SELECT number, count(DISTINCT org_id) AS orgs FROM counted GROUP BY number),
known AS (SELECT origin_type::VARCHAR AS origin_type_id, true AS is_known FROM ${built_in_ranks})
SELECT * FROM (
    SELECT org_id, origin_id, label, origin_type_id,
        unnest([
            if(${org_number} IS NULL, 'bad_org_id', NULL),
            if(number IS NULL, 'bad_origin_id', NULL),
            if(is_known IS NULL, 'unknown_type', NULL),
            if(label IS NULL, 'no_label', NULL),
            if(regexp_matches(label, '[,\r\n]'), 'unsafe_label', NULL),
            if(copies > 1, 'repeated_row', NULL),
            if(orgs > 1, 'several_orgs', NULL)
        ]) AS problem,
        copies
    FROM counted LEFT JOIN spread USING (number) LEFT JOIN known USING (origin_type_id)
)
WHERE problem IS NOT NULL
