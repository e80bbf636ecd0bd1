-- The wholly readable text lines as typed lookups.
SELECT ts, handling, categories, qname, origin_id, batch_hour
FROM ${text_lookups}
WHERE ts IS NOT NULL AND categories IS NOT NULL AND qname IS NOT NULL AND origin_id IS NOT NULL
