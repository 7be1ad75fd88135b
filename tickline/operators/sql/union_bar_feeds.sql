-- union_bar_feeds: reference result over the tables as views (DuckDB).
WITH bars AS (
  SELECT 'full' AS feed, run_id, ticker, ts, open, high, low, close, adj_close, CAST(volume AS BIGINT) AS volume, fetched_at FROM raw_bars
  UNION ALL
  SELECT 'basic' AS feed, run_id, ticker, ts AT TIME ZONE 'UTC' AS ts, "Open", "High", "Low", "Close", "Close", CAST(0 AS BIGINT), fetched_at FROM raw_bars_basic
)
SELECT * FROM bars
