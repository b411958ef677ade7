-- First trade of each symbol-day against the prior close (DuckDB).
WITH {{latest}}, o AS (
  SELECT trade_dt, symbol, trade_pr AS open_pr FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm ASC NULLS FIRST,
      event_seq_nb ASC NULLS FIRST, exchange ASC NULLS FIRST, trade_pr ASC NULLS FIRST) AS rf FROM trades) WHERE rf = 1)
SELECT o.trade_dt, o.symbol, o.open_pr, c.close_pr, CAST(o.open_pr - c.close_pr AS DECIMAL(23, 8)) AS gap
FROM o LEFT JOIN priors p ON p.trade_dt = o.trade_dt
LEFT JOIN closes c ON c.trade_dt = p.prior_dt AND c.symbol = o.symbol
