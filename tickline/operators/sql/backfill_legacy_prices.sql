-- backfill_legacy_prices: reference result over the tables as views (DuckDB).
WITH r AS (
  SELECT ticker, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS d,
    coalesce(open, close, adj_close, 0.0) AS o, coalesce(high, close, adj_close, 0.0) AS h,
    coalesce(low, close, adj_close, 0.0) AS l, coalesce(close, adj_close, open, 0.0) AS c,
    coalesce(adj_close, close, open, 0.0) AS a, CAST(coalesce(greatest(volume, 0), 0) AS BIGINT) AS v
  FROM legacy_prices
)
SELECT ticker, d AS date, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS timestamp_utc, o AS open, h AS high, l AS low,
  c AS close, a AS adj_close, v AS volume
FROM r WHERE d IS NOT NULL AND o >= 0 AND h >= 0 AND l >= 0 AND c >= 0 AND a >= 0
