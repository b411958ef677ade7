-- Each latest quote with the prior trading day's close (DuckDB).
WITH {{latest}}
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr, p.prior_dt, c.close_pr
FROM quotes q LEFT JOIN priors p ON p.trade_dt = q.trade_dt
LEFT JOIN closes c ON c.trade_dt = p.prior_dt AND c.symbol = q.symbol
