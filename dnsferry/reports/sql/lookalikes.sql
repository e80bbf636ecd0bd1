-- The domains one edit from a popular one. DuckDB's own edit distance counts bytes, so edits are spelled out.
WITH domains AS (
    SELECT base_domain AS name, count(DISTINCT origin_id) AS origins, count(*) FILTER (threat) AS threats,
        row_number() OVER (ORDER BY count(DISTINCT origin_id) DESC, base_domain) <= 100 AS is_popular
    FROM ${described_lookups} WHERE base_domain IS NOT NULL GROUP BY base_domain
)
SELECT d.name AS base_domain, p.name AS popular_domain, d.origins, p.origins AS popular_origins,
    d.threats AS threat_lookups
FROM domains AS d JOIN domains AS p ON p.is_popular AND NOT d.is_popular AND abs(length(d.name) - length(p.name)) <= 1
WHERE list_bool_or(list_transform(
    range(least(length(d.name), length(p.name)) + 1),
    lambda n: left(d.name, n) = left(p.name, n) AND (
        substr(d.name, n + 2) = substr(p.name, n + 2)
        OR substr(d.name, n + 2) = substr(p.name, n + 1)
        OR substr(d.name, n + 1) = substr(p.name, n + 2)
    )
))
