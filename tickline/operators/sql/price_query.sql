-- price_query: reference result over the tables as views (DuckDB).
SELECT * FROM prices ORDER BY date, ticker
