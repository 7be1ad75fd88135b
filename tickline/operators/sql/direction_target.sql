-- direction_target: reference result over the tables as views (DuckDB).
SELECT ticker, date, close, CAST(CASE WHEN lead(close) OVER (PARTITION BY ticker ORDER BY date) > close THEN 1 ELSE 0 END AS INTEGER) AS target_direction_next_day FROM prices
