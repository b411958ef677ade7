-- Daily OHLC and count per symbol (DuckDB).
WITH {{latest}}, o AS (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm ASC NULLS FIRST,
              event_seq_nb ASC NULLS FIRST, exchange ASC NULLS FIRST, trade_pr ASC NULLS FIRST) AS rf,
            row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm DESC NULLS LAST,
              event_seq_nb DESC NULLS LAST, exchange DESC NULLS LAST, trade_pr DESC NULLS LAST) AS rl
  FROM trades)
SELECT trade_dt, symbol, max(CASE WHEN rf = 1 THEN trade_pr END) AS open_pr, max(trade_pr) AS high_pr,
       min(trade_pr) AS low_pr, max(CASE WHEN rl = 1 THEN trade_pr END) AS last_pr, count(*) AS trades
FROM o GROUP BY trade_dt, symbol
