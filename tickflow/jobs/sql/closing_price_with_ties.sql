-- Every trade tied on its symbol-day's last time, with the close (DuckDB).
WITH {{latest}}
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, c.close_pr
FROM trades t JOIN closes c
  ON t.trade_dt IS NOT DISTINCT FROM c.trade_dt AND t.symbol IS NOT DISTINCT FROM c.symbol AND t.event_tm = c.last_trade_tm
