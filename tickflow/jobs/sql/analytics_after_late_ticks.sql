-- Enriched quotes over the staged events merged with the late batch (DuckDB).
WITH {{latest_merged}}
SELECT f.trade_dt, f.event_tm, f.symbol, f.event_seq_nb, f.bid_pr, f.bid_size, f.ask_pr, f.ask_size,
       f.last_tr.p AS last_trade_pr, f.last_tr.a AS last_mov_avg_pr,
       CAST(f.bid_pr - c.close_pr AS DECIMAL(23, 8)) AS bid_pr_mv,
       CAST(f.ask_pr - c.close_pr AS DECIMAL(23, 8)) AS ask_pr_mv
FROM filled f
LEFT JOIN priors p ON p.trade_dt = f.trade_dt
LEFT JOIN closes c ON c.trade_dt = p.prior_dt AND c.symbol = f.symbol
WHERE f.is_quote = 1
