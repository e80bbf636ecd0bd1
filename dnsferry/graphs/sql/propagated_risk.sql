-- Each domain's risk after ten passes between domains and origins.
WITH RECURSIVE visits AS (
    SELECT base_domain, origin_id, bool_or(threat) AS threat FROM ${described_lookups}
    WHERE origin_id IS NOT NULL AND base_domain IS NOT NULL GROUP BY ALL
), risks AS (
    SELECT 0 AS step, base_domain, bool_or(threat) AS flagged, count(*) AS origins, bool_or(threat)::DOUBLE AS risk
    FROM visits GROUP BY base_domain
    UNION ALL
    SELECT step + 1, base_domain, bool_or(threat), count(*), if(bool_or(threat), 1, 0.85 * avg(exposure))
    FROM visits JOIN (
        SELECT step, origin_id, avg(risk) AS exposure
        FROM risks JOIN visits USING (base_domain) WHERE step < 10 GROUP BY ALL
    ) USING (origin_id)
    GROUP BY step, base_domain
)
SELECT base_domain, flagged, origins, risk FROM risks WHERE step = 10
