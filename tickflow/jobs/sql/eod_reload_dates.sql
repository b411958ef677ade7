-- End-of-day rows of the two greatest trade dates (DuckDB).
WITH {{latest}}
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size
FROM latest
WHERE trade_dt IN (SELECT DISTINCT trade_dt FROM tick_events WHERE trade_dt IS NOT NULL ORDER BY trade_dt DESC LIMIT 2)
