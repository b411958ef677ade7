-- Each latest quote with the last trade at or before it (DuckDB).
WITH {{latest}}
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr, ask_size,
       last_tr.p AS last_trade_pr, last_tr.a AS last_mov_avg_pr
FROM filled WHERE is_quote = 1
