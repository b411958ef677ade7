-- Bid and ask movement against the prior close (DuckDB).
WITH {{latest}}
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
       CAST(q.bid_pr - c.close_pr AS DECIMAL(23, 8)) AS bid_pr_mv, CAST(q.ask_pr - c.close_pr AS DECIMAL(23, 8)) AS ask_pr_mv
FROM quotes q LEFT JOIN priors p ON p.trade_dt = q.trade_dt
LEFT JOIN closes c ON c.trade_dt = p.prior_dt AND c.symbol = q.symbol
