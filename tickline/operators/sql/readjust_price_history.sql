-- Histories rebuilt on the split and dividend basis of each ticker's latest day.
WITH ranked AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, row_number() OVER (
    PARTITION BY ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE)
    ORDER BY fetched_at DESC, run_id DESC, ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
      adj_close DESC NULLS LAST, volume DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS nth
  FROM raw_bars
), priced AS (
  SELECT *, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM ranked WHERE nth = 1
), acted AS (
  SELECT *, CASE WHEN stock_splits > 0 THEN 1 / stock_splits ELSE 1 END
    * CASE WHEN dividends > 0 AND dividends < p THEN 1 - dividends / p ELSE 1 END AS action
  FROM priced
), factored AS (
  SELECT *, coalesce(product(action) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
  FROM acted
)
SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
  greatest(coalesce(volume, 0), 0) / factor AS volume, factor
FROM factored
