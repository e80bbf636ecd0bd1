-- The campaigns of harmful domains that share victims.
WITH hits AS (
    SELECT DISTINCT base_domain, origin_id FROM ${described_lookups}
    WHERE threat AND origin_id IS NOT NULL AND base_domain IS NOT NULL
), links AS (
    SELECT x.base_domain AS a, y.base_domain AS b FROM hits AS x JOIN hits AS y USING (origin_id)
    GROUP BY ALL HAVING count(*) >= 2 OR a = b
), members AS (SELECT node AS base_domain, component AS campaign, size AS campaign_domains FROM ${components})
SELECT base_domain, campaign, campaign_domains, campaign_victims
FROM members JOIN (
    SELECT campaign, count(DISTINCT origin_id) AS campaign_victims
    FROM members JOIN hits USING (base_domain) GROUP BY ALL
) USING (campaign)
