-- Latest arrival per class and event key (DuckDB).
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, max(arrival_tm) AS arrival_tm
FROM tick_events WHERE rec_type IN ('T', 'Q')
GROUP BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
