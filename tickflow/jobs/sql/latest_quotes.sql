-- Latest version of each quote event (DuckDB).
WITH {{latest}}
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM quotes
