-- Return, volatility, drawdown and volume of every ticker over each report window.
WITH days AS (
  SELECT ticker, date, close, volume,
    close / nullif(lag(close) OVER w, 0) - 1 AS r,
    close / nullif(max(close) OVER (w ROWS UNBOUNDED PRECEDING), 0) - 1 AS dd
  FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), windows(label, days) AS (VALUES ('full', 1000000), ('1m', 30), ('3m', 90), ('1y', 365))
SELECT label, ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
  arg_max(close, date) / nullif(arg_min(close, date), 0) - 1 AS total_return, stddev_samp(r) AS volatility,
  min(dd) AS worst_drawdown, arg_min(date, (dd, date)) FILTER (WHERE dd IS NOT NULL) AS worst_date, avg(volume) AS mean_volume
FROM days, windows
WHERE date_diff('day', date, (SELECT max(date) FROM prices)) <= windows.days
GROUP BY label, ticker
