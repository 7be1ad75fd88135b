-- validate_ingest_runs: reference result over the tables as views (DuckDB).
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
SELECT run_id, feed, s AS start_date, e AS end_date, ticker_count,
  CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM status
