-- ema_and_macd: reference result over the prices view (DuckDB).
WITH s AS (
  SELECT ticker, date, close,
    list(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cl
  FROM prices
), e AS (
  SELECT ticker, date, close,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 6) + x * (2.0 / 6)) / ((1 - 2.0 / 6) + 2.0 / 6) END) AS ema_5,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 11) + x * (2.0 / 11)) / ((1 - 2.0 / 11) + 2.0 / 11) END) AS ema_10,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 21) + x * (2.0 / 21)) / ((1 - 2.0 / 21) + 2.0 / 21) END) AS ema_20,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 13) + x * (2.0 / 13)) / ((1 - 2.0 / 13) + 2.0 / 13) END)
      - list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 27) + x * (2.0 / 27)) / ((1 - 2.0 / 27) + 2.0 / 27) END) AS macd_line
  FROM s
), m AS (
  SELECT *,
    list(macd_line) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ml
  FROM e
), ema AS (
  SELECT ticker, date, ema_5, ema_10, ema_20, macd_line,
    list_reduce(ml, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 10) + x * (2.0 / 10)) / ((1 - 2.0 / 10) + 2.0 / 10) END) AS macd_signal
  FROM m
)
SELECT ticker, date, ema_5, ema_10, ema_20, macd_line, macd_signal, macd_line - macd_signal AS macd_hist FROM ema
