-- upsert_prices: reference result over the tables as views (DuckDB).
WITH flags AS (SELECT *, (ticker IS NULL OR date IS NULL OR timestamp_utc IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL OR volume IS NULL) AS null_row, (coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false) OR coalesce(close < 0, false) OR coalesce(adj_close < 0, false) OR coalesce(volume < 0, false)) AS negative_row FROM price_updates),
status AS (SELECT batch_id, NOT bool_or(null_row OR negative_row) AS accepted FROM flags GROUP BY batch_id)
, win AS (
  SELECT * FROM (SELECT u.*, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, update_id DESC) AS rk
    FROM price_updates u WHERE batch_id IN (SELECT batch_id FROM status WHERE accepted)) t WHERE rk = 1
)
SELECT ticker, date, timestamp_utc, open, high, low, close, adj_close, volume FROM prices p
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.ticker = p.ticker AND w.date = p.date)
UNION ALL
SELECT ticker, date, timestamp_utc, open, high, low, close, adj_close, volume FROM win
