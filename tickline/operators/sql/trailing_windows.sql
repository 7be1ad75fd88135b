-- trailing_windows: reference result over the tables as views (DuckDB).
WITH enriched AS (SELECT ticker, date, close, volume FROM prices)
, labeled AS (
  SELECT w.label, e.ticker, e.date, e.close, e.volume FROM enriched e
  JOIN (SELECT * FROM (VALUES ('full', NULL), ('1m', 30), ('3m', 90), ('1y', 365)) v(label, days)) w
    ON w.days IS NULL OR e.date >= (SELECT max(date) FROM prices) - CAST(w.days AS INTEGER)
)
SELECT label, ticker, date, close, volume FROM labeled
