-- Rows whose arrival equals the latest arrival of some key of their class (DuckDB).
WITH m AS (
  SELECT DISTINCT rec_type, a FROM (
    SELECT rec_type, max(arrival_tm) AS a FROM tick_events WHERE rec_type IN ('T', 'Q')
    GROUP BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
  WHERE a IS NOT NULL)
SELECT t.rec_type, t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.arrival_tm,
       t.trade_pr, t.bid_pr, t.bid_size, t.ask_pr, t.ask_size
FROM tick_events t JOIN m ON m.rec_type = t.rec_type AND m.a = t.arrival_tm
