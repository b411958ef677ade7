-- Latest quotes with ask at or below bid (DuckDB).
WITH {{latest}}
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, ask_pr,
       CASE WHEN ask_pr = bid_pr THEN 'locked' ELSE 'crossed' END AS state
FROM quotes WHERE ask_pr <= bid_pr
