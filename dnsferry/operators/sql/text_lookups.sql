-- Each text line with its fields, and with the time, origin and categories that can be read from them.
WITH fields AS (
    SELECT line, batch_hour, nullif(f[1], '') AS stamp, nullif(f[6], '') AS handling, f[7] AS origin_id,
        nullif(f[9], '') AS qname, nullif(f[14], '') AS mask
    FROM (SELECT *, string_split(line, ' ') AS f FROM dns_log_lines)
)
SELECT *, ${decoded_bits} AS categories
FROM (SELECT * REPLACE (${origin_number} AS origin_id), ${stamp_time} AS ts, ${mask_bits} AS set_bits FROM fields)
