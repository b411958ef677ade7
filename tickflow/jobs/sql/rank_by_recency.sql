-- Latest trades ranked newest first per symbol-day (DuckDB).
WITH {{latest}}
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
  CAST(CASE WHEN event_tm IS NULL THEN 1 ELSE rank() OVER (
    PARTITION BY trade_dt, symbol, event_tm IS NULL ORDER BY event_tm DESC) END AS INTEGER) AS time_rank
FROM trades
