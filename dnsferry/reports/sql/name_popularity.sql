-- Every host and parent domain of a delivery day, ranked by its clients, with its place on the day before.
WITH names AS (
    SELECT DISTINCT delivery_day, origin_id, client_ip, name
    FROM ${described_lookups}
    JOIN (
        SELECT host, unnest([array_to_string(labels[i:], '.') FOR i IN range(1, len(labels) + 1)]) AS name
        FROM (SELECT DISTINCT host, string_split(host, '.') AS labels FROM ${name_dictionary})
    ) USING (host)
    WHERE origin_id IS NOT NULL
), ranked AS (
    SELECT delivery_day, name, count(*) AS clients,
        row_number() OVER (PARTITION BY delivery_day ORDER BY count(*) DESC, name) AS place
    FROM names GROUP BY delivery_day, name
)
SELECT today.*, yesterday.place AS previous_place
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.name = today.name AND yesterday.delivery_day = today.delivery_day - 1
