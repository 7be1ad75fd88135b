-- price_batch_validation: reference result over the tables as views (DuckDB).
WITH flags AS (SELECT *, (ticker IS NULL OR date IS NULL OR timestamp_utc IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL OR volume IS NULL) AS null_row, (coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false) OR coalesce(close < 0, false) OR coalesce(adj_close < 0, false) OR coalesce(volume < 0, false)) AS negative_row FROM price_updates),
status AS (SELECT batch_id, NOT bool_or(null_row OR negative_row) AS accepted FROM flags GROUP BY batch_id)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE null_row) AS null_rows,
  count(*) FILTER (WHERE negative_row) AS negative_rows,
  count(*) - count(DISTINCT (ticker, date)) AS duplicate_keys,
  count(*) FILTER (WHERE null_row) = 0 AND count(*) FILTER (WHERE negative_row) = 0 AS accepted
FROM flags GROUP BY batch_id
