-- latest_raw_delivery: reference result over the tables as views (DuckDB).
WITH bars AS (
  SELECT 'full' AS feed, run_id, ticker, ts, open, high, low, close, adj_close, CAST(volume AS BIGINT) AS volume, fetched_at FROM raw_bars
  UNION ALL
  SELECT 'basic' AS feed, run_id, ticker, ts AT TIME ZONE 'UTC' AS ts, "Open", "High", "Low", "Close", "Close", CAST(0 AS BIGINT), fetched_at FROM raw_bars_basic
)
SELECT ticker, ts, feed, run_id, fetched_at, open, high, low, close, adj_close, volume, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY ticker, ts) AS deliveries,
    row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC NULLS LAST, run_id DESC NULLS LAST,
                       close DESC NULLS LAST, volume DESC NULLS LAST, feed DESC NULLS LAST, open DESC NULLS LAST,
                       high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rk
  FROM bars) t
WHERE rk = 1
