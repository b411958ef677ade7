-- Trade dates whose enriched quotes change when the late batch is merged (DuckDB).
WITH b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size,
      row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST,
                 bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS rn
    FROM tick_events WHERE rec_type IN ('T', 'Q')) WHERE rn = 1
), a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size,
      row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST,
                 bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS rn
    FROM (SELECT * FROM tick_events UNION ALL SELECT * FROM late_ticks) WHERE rec_type IN ('T', 'Q')) WHERE rn = 1
), diff AS (
  (SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)
), changed AS (
  SELECT DISTINCT trade_dt FROM diff WHERE trade_dt IS NOT NULL
), changed_trades AS (
  SELECT DISTINCT trade_dt FROM diff WHERE trade_dt IS NOT NULL AND rec_type = 'T'
), alld AS (
  SELECT DISTINCT trade_dt FROM (SELECT trade_dt FROM a UNION ALL SELECT trade_dt FROM b) WHERE trade_dt IS NOT NULL
), pr AS (
  SELECT d.trade_dt,
    (SELECT max(x.trade_dt) FROM b x WHERE x.rec_type = 'T' AND x.trade_dt < d.trade_dt) AS before_dt,
    (SELECT max(x.trade_dt) FROM a x WHERE x.rec_type = 'T' AND x.trade_dt < d.trade_dt) AS after_dt
  FROM alld d
)
SELECT trade_dt FROM changed
UNION SELECT trade_dt FROM pr WHERE before_dt IS DISTINCT FROM after_dt
UNION SELECT trade_dt FROM pr WHERE after_dt IN (SELECT trade_dt FROM changed_trades)
