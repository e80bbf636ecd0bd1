-- What the Parquet feed delivers when the next export takes over 96 hours after the first delivery.
WITH takeover AS (SELECT epoch_us(min(batch_hour)) + 96 * 3600000000 AS moment FROM dns_logs),
judged AS (
    SELECT * FROM (WITH run_identities AS (SELECT * FROM identities) SELECT * FROM ${hourly_events})
    WHERE epoch_us(part) < (SELECT moment FROM takeover)
    UNION ALL
    SELECT * FROM (WITH run_identities AS (SELECT * FROM identities_next) SELECT * FROM ${hourly_events})
    WHERE epoch_us(part) >= (SELECT moment FROM takeover)
)
SELECT part AS batch_hour, if(epoch_us(part) < (SELECT moment FROM takeover), 'first', 'next') AS export_name,
    * EXCLUDE (part)
FROM ${delivered_rows}
