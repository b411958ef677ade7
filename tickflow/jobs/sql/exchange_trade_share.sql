-- Each exchange's share of a symbol-day's trades (DuckDB).
WITH {{latest}}, c AS (SELECT trade_dt, symbol, exchange, count(*) AS trades FROM trades GROUP BY ALL)
SELECT trade_dt, symbol, exchange, trades, trades / sum(trades) OVER (PARTITION BY trade_dt, symbol) AS share FROM c
