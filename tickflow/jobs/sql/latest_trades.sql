-- Latest version of each trade event (DuckDB).
WITH {{latest}}
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM trades
