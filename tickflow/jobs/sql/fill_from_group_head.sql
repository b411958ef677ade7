-- Latest trade carried over every timeline row (DuckDB).
WITH {{latest}}
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, last_tr.p AS last_trade_pr, last_tr.a AS last_mov_avg_pr
FROM filled
