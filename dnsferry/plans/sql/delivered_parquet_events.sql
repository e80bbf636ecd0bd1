-- What the main job delivers from the Parquet feed.
WITH judged AS ${parquet_events}
SELECT * EXCLUDE (part) FROM ${delivered_rows}
