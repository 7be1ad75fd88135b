-- clean_run_bars: reference result over the tables as views (DuckDB).
WITH r0 AS (
  SELECT run_id, feed, requested_at, tickers, start_date,
    coalesce(end_date, CAST(requested_at AT TIME ZONE 'UTC' AS DATE)) AS e
  FROM ingest_runs
), runs AS (
  SELECT *, coalesce(start_date, CAST(e - INTERVAL 365 DAY AS DATE)) AS s,
    CAST(coalesce(len(list_distinct(tickers)), 0) AS INTEGER) AS ticker_count
  FROM r0
), status AS (
  SELECT *, CASE WHEN NOT (s < e) THEN 'start_not_before_end' WHEN ticker_count = 0 THEN 'no_tickers' END AS reason
  FROM runs
)
, bars AS (
  SELECT 'full' AS feed, run_id, ticker, ts, open, high, low, close, adj_close, CAST(volume AS BIGINT) AS volume, fetched_at FROM raw_bars
  UNION ALL
  SELECT 'basic' AS feed, run_id, ticker, ts AT TIME ZONE 'UTC' AS ts, "Open", "High", "Low", "Close", "Close", CAST(0 AS BIGINT), fetched_at FROM raw_bars_basic
)
, rt AS (
  SELECT DISTINCT run_id, feed, requested_at, s AS start_date, e AS end_date, ticker FROM (
    SELECT run_id, feed, requested_at, s, e, unnest(tickers) AS ticker FROM status WHERE reason IS NULL) x
  WHERE ticker IS NOT NULL
), rb AS (
  SELECT b.*, rt.start_date, rt.end_date, rt.requested_at FROM bars b
  JOIN rt ON b.run_id = rt.run_id AND b.feed = rt.feed AND b.ticker = rt.ticker
)
, pairs AS (SELECT DISTINCT run_id, ticker, start_date, end_date, requested_at FROM rb
), grid AS (
  SELECT run_id, ticker, requested_at, date FROM (
    SELECT run_id, ticker, requested_at, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM pairs) g
  WHERE (isodow(date) BETWEEN 1 AND 5 AND NOT ((isodow(date) BETWEEN 1 AND 5 AND month(date) = 1 AND day(date) = 1) OR (isodow(date) = 5 AND month((date + 1)) = 1 AND day((date + 1)) = 1) OR (isodow(date) = 1 AND month((date - 1)) = 1 AND day((date - 1)) = 1) OR (isodow(date) BETWEEN 1 AND 5 AND month(date) = 6 AND day(date) = 19 AND year(date) >= 2021) OR (isodow(date) = 5 AND month((date + 1)) = 6 AND day((date + 1)) = 19 AND year((date + 1)) >= 2021) OR (isodow(date) = 1 AND month((date - 1)) = 6 AND day((date - 1)) = 19 AND year((date - 1)) >= 2021) OR (isodow(date) BETWEEN 1 AND 5 AND month(date) = 7 AND day(date) = 4) OR (isodow(date) = 5 AND month((date + 1)) = 7 AND day((date + 1)) = 4) OR (isodow(date) = 1 AND month((date - 1)) = 7 AND day((date - 1)) = 4) OR (isodow(date) BETWEEN 1 AND 5 AND month(date) = 11 AND day(date) = 11) OR (isodow(date) = 5 AND month((date + 1)) = 11 AND day((date + 1)) = 11) OR (isodow(date) = 1 AND month((date - 1)) = 11 AND day((date - 1)) = 11) OR (isodow(date) BETWEEN 1 AND 5 AND month(date) = 12 AND day(date) = 25) OR (isodow(date) = 5 AND month((date + 1)) = 12 AND day((date + 1)) = 25) OR (isodow(date) = 1 AND month((date - 1)) = 12 AND day((date - 1)) = 25) OR (month(date) = 1 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21 AND year(date) >= 1986) OR (month(date) = 2 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21) OR (month(date) = 5 AND isodow(date) = 1 AND day(date) BETWEEN 25 AND 31) OR (month(date) = 9 AND isodow(date) = 1 AND day(date) BETWEEN 1 AND 7) OR (month(date) = 10 AND isodow(date) = 1 AND day(date) BETWEEN 8 AND 14) OR (month(date) = 11 AND isodow(date) = 4 AND day(date) BETWEEN 22 AND 28)))
), mid AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date FROM rb WHERE epoch_us(ts) % 86400000000 = 0
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, ticker, date ORDER BY fetched_at DESC NULLS LAST,
      close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
      adj_close DESC NULLS LAST) AS rk FROM mid) t WHERE rk = 1
), j AS (
  SELECT g.run_id, g.ticker, g.date, g.requested_at, b.open, b.high, b.low, b.close, b.adj_close, b.volume,
    CASE WHEN b.close IS NOT NULL AND b.adj_close IS NOT NULL AND b.close <> 0 THEN b.adj_close / b.close ELSE 1.0 END AS f
  FROM grid g LEFT JOIN best b ON g.run_id = b.run_id AND g.ticker = b.ticker AND g.date = b.date
), a AS (
  SELECT run_id, ticker, date, requested_at, open * f AS open, high * f AS high, low * f AS low, adj_close AS close, adj_close,
    CAST(round_even(greatest(coalesce(volume / CASE WHEN f = 0 THEN 1.0 ELSE f END, 0.0), 0.0), 0) AS BIGINT) AS volume
  FROM j
), filled AS (
  SELECT run_id, ticker, date, requested_at,
    last_value(open IGNORE NULLS) OVER c AS open, last_value(high IGNORE NULLS) OVER c AS high,
    last_value(low IGNORE NULLS) OVER c AS low, last_value(close IGNORE NULLS) OVER c AS close,
    last_value(adj_close IGNORE NULLS) OVER c AS adj_close, volume
  FROM a WINDOW c AS (PARTITION BY run_id, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), clean AS (
  SELECT run_id, ticker, date, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC' AS timestamp_utc, open, high, low, close, adj_close,
    volume, requested_at
  FROM filled WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL
)
SELECT run_id, ticker, date, timestamp_utc, open, high, low, close, adj_close, volume FROM clean
