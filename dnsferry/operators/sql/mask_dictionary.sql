-- Each mask text, decoded.
SELECT mask, set_bits, categories, count(*) AS line_count FROM ${text_lookups} WHERE mask IS NOT NULL GROUP BY ALL
