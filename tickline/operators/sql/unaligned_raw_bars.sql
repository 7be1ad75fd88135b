-- unaligned_raw_bars: reference result over the tables as views (DuckDB).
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
, why AS (
  SELECT run_id, ticker, ts,
    CASE WHEN epoch_us(ts) % 86400000000 <> 0 THEN 'not_midnight_utc'
         WHEN CAST(ts AT TIME ZONE 'UTC' AS DATE) < start_date OR CAST(ts AT TIME ZONE 'UTC' AS DATE) > end_date THEN 'outside_range'
         WHEN NOT (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 5 AND NOT ((isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 5 AND month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 5 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 1 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 1) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 1 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 1) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 5 AND month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 6 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 19 AND year(CAST(ts AT TIME ZONE 'UTC' AS DATE)) >= 2021) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 5 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 6 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 19 AND year((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) >= 2021) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 6 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 19 AND year((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) >= 2021) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 5 AND month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 7 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 4) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 5 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 7 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 4) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 7 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 4) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 5 AND month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 11 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 11) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 5 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 11 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 11) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 11 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 11) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 5 AND month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 12 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 25) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 5 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 12 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1)) = 25) OR (isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND month((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 12 AND day((CAST(ts AT TIME ZONE 'UTC' AS DATE) - 1)) = 25) OR (month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 15 AND 21 AND year(CAST(ts AT TIME ZONE 'UTC' AS DATE)) >= 1986) OR (month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 2 AND isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 15 AND 21) OR (month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 5 AND isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 25 AND 31) OR (month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 9 AND isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 7) OR (month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 10 AND isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 1 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 8 AND 14) OR (month(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 11 AND isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) = 4 AND day(CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 22 AND 28))) THEN 'not_business_day' END AS reason
  FROM rb
)
SELECT run_id, ticker, ts, reason, count(*) AS rows FROM why WHERE reason IS NOT NULL GROUP BY ALL
