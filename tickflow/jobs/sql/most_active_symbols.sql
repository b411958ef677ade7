-- Ten most traded symbols per date (DuckDB).
WITH {{latest}}, c AS (SELECT trade_dt, symbol, count(*) AS trades FROM trades GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_dt ORDER BY trades DESC, symbol ASC NULLS FIRST) AS rank FROM c)
SELECT trade_dt, CAST(rank AS INTEGER) AS rank, symbol, trades FROM r WHERE rank <= 10
