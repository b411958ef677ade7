-- End-of-day rows over the staged events merged with the late batch (DuckDB).
WITH {{latest_merged}}
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size FROM latest
