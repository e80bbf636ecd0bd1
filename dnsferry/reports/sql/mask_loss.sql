-- What decoding loses of each category.
WITH positions AS (SELECT handling, list_max(set_bits) AS highest, unnest(set_bits) AS category FROM ${text_lookups})
SELECT category, count(*) AS lines_set, count(*) FILTER (category >= highest - 1) AS lines_lost,
    lines_lost / lines_set AS lost_share,
    count(*) FILTER (category = 151 AND category >= highest - 1 AND handling IN ('url-proxy', 'url-proxy-https'))
        AS verdicts_lost
FROM positions
GROUP BY category
