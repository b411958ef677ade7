-- End-of-day load (DuckDB): latest version of every trade and quote event, 12 columns.
WITH {{latest}}
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size FROM latest
