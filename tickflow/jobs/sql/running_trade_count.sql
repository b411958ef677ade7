-- Trades at or before each timeline row (DuckDB).
WITH {{latest}}
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
  CASE WHEN event_tm IS NULL THEN 0 ELSE count(CASE WHEN rec_type = 'T' THEN 1 END) OVER (
    PARTITION BY trade_dt, symbol, event_tm IS NULL ORDER BY event_tm
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS event_partition
FROM latest
