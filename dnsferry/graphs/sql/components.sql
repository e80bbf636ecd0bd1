-- Each node of the symmetric, reflexive relation "links" (a, b) with the smallest node that it can reach.
WITH RECURSIVE reached (node, component) USING KEY (node) AS (
    SELECT a, min(b) FROM links GROUP BY a
    UNION ALL
    SELECT links.b, min(news.component)
    FROM reached AS news
    JOIN links ON links.a = news.node
    JOIN recurring.reached AS known ON known.node = links.b AND news.component < known.component
    GROUP BY links.b
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM reached
