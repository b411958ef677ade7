-- Trade and quote rows occurring more than once (DuckDB).
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size,
       ask_pr, ask_size, count(*) AS copies
FROM tick_events WHERE rec_type IN ('T', 'Q')
GROUP BY ALL HAVING count(*) > 1
