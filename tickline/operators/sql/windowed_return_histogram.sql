-- windowed_return_histogram: reference result over the tables as views (DuckDB).
WITH l AS (
  SELECT ticker, date, close, volume,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS return_1d,
    max(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS roll_max,
    CASE WHEN count(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vmean,
    CASE WHEN count(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vstd
  FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), enriched AS (
  SELECT ticker, date, close, volume, return_1d, roll_max,
    CASE WHEN roll_max <> 0 THEN close / roll_max - 1 END AS drawdown,
    CASE WHEN vstd <> 0 THEN (volume - vmean) / vstd END AS volume_zscore,
    CASE WHEN count(return_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(return_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS rolling_vol_20d
  FROM l
)
, labeled AS (
  SELECT w.label, e.* FROM enriched e
  JOIN (SELECT * FROM (VALUES ('full', NULL), ('1m', 30), ('3m', 90), ('1y', 365)) v(label, days)) w
    ON w.days IS NULL OR e.date >= (SELECT max(date) FROM prices) - CAST(w.days AS INTEGER)
)
, vals AS (SELECT label, return_1d AS value FROM labeled WHERE return_1d IS NOT NULL
), st AS (
  SELECT label, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM vals GROUP BY label
), edges AS (
  SELECT label, b.bin, lo + (b.bin - 1) * ((hi - lo) / 50) AS lower, lo + b.bin * ((hi - lo) / 50) AS upper, lo, hi
  FROM st, (SELECT range AS bin FROM range(1, 51)) b
), assigned AS (
  SELECT v.label, e.bin FROM vals v JOIN edges e ON v.label = e.label AND 
    ((v.value >= e.lower AND v.value < e.upper AND e.bin < 50) OR (e.bin = 50 AND v.value >= e.lower))
)
SELECT e.label, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, count(a.bin) AS count
FROM edges e LEFT JOIN assigned a ON a.label = e.label AND a.bin = e.bin
GROUP BY ALL
