-- Corrected events with version count and first/kept price (DuckDB).
WITH d AS (
  SELECT DISTINCT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
         trade_pr, bid_pr, bid_size, ask_pr, ask_size
  FROM tick_events WHERE rec_type IN ('T', 'Q')
), o AS (
  SELECT *, CASE WHEN rec_type = 'T' THEN trade_pr ELSE bid_pr END AS price,
    count(*) OVER k AS versions,
    row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm ASC NULLS FIRST, trade_pr ASC NULLS FIRST, bid_pr ASC NULLS FIRST,
               bid_size ASC NULLS FIRST, ask_pr ASC NULLS FIRST, ask_size ASC NULLS FIRST) AS rf,
    row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST,
               bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS rl,
    min(arrival_tm) OVER k AS first_arrival_tm, max(arrival_tm) OVER k AS last_arrival_tm
  FROM d
  WINDOW k AS (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, versions, first_arrival_tm, last_arrival_tm,
       max(CASE WHEN rf = 1 THEN price END) AS first_price, max(CASE WHEN rl = 1 THEN price END) AS last_price
FROM o WHERE versions >= 2
GROUP BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, versions, first_arrival_tm, last_arrival_tm
