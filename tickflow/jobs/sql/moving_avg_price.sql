-- 30-minute moving average at each latest trade (DuckDB).
WITH {{latest}}
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr, frame_trades FROM avgd
