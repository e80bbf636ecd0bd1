-- The metrics of one run over the Parquet feed.
WITH judged AS ${parquet_events}
SELECT * FROM ${metric_rows}
