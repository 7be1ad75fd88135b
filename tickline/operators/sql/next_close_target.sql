-- next_close_target: reference result over the tables as views (DuckDB).
SELECT ticker, date, close, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS target_close_next_day FROM prices
