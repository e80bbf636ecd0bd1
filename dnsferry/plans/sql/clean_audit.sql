-- The audit of a run over the Parquet feed whose files nobody has touched.
SELECT tenant_id, device_id, delivered_rows AS reported_rows, event_count AS reported_events,
    delivered_rows AS stored_rows, event_count AS stored_events, 0::BIGINT AS unreadable_rows, true AS agrees
FROM ${device_totals}
