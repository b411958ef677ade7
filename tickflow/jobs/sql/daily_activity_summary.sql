-- Staged and kept counts per symbol-day (DuckDB).
WITH {{latest}}, staged AS (
  SELECT trade_dt, symbol, count(*) FILTER (WHERE rec_type = 'T') AS staged_trades,
         count(*) FILTER (WHERE rec_type = 'Q') AS staged_quotes
  FROM tick_events WHERE rec_type IN ('T', 'Q') GROUP BY trade_dt, symbol
), kept AS (
  SELECT trade_dt, symbol, count(*) FILTER (WHERE rec_type = 'T') AS kept_trades,
         count(*) FILTER (WHERE rec_type = 'Q') AS kept_quotes, count(DISTINCT exchange) AS exchanges,
         min(event_tm) AS first_event_tm, max(event_tm) AS last_event_tm
  FROM latest GROUP BY trade_dt, symbol
)
SELECT s.trade_dt, s.symbol, staged_trades, kept_trades, staged_quotes, kept_quotes, exchanges, first_event_tm, last_event_tm
FROM staged s LEFT JOIN kept k ON s.trade_dt IS NOT DISTINCT FROM k.trade_dt AND s.symbol IS NOT DISTINCT FROM k.symbol
