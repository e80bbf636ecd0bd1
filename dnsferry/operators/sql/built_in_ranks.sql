-- The origin types, from the most to the least granular.
SELECT unnest(types) AS origin_type, (generate_subscripts(types, 1) - 1)::INTEGER AS granularity
FROM (SELECT [36, 34, 9, 11, 7, 5, 19, 24, 3, 15, 28, 30, 21, 13, 32, 1, 17, 22, 26] AS types)
