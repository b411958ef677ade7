latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
           trade_pr, bid_pr, bid_size, ask_pr, ask_size,
           row_number() OVER (
             PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
             ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST,
                      bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS rn
    FROM {{events}} WHERE rec_type IN ('T', 'Q'))
  WHERE rn = 1
), trades AS (
  SELECT * FROM latest WHERE rec_type = 'T'
), quotes AS (
  SELECT * FROM latest WHERE rec_type = 'Q'
), framed AS (
  SELECT *, sum(trade_pr) OVER w AS fs, count(trade_pr) OVER w AS fn, count(*) OVER w AS frame_trades
  FROM trades
  WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm
               RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW)
), avgd AS (
  SELECT *,
    CAST(CAST(CASE WHEN fn = 0 THEN NULL
                   WHEN fs < 0 THEN -((2 * CAST(-fs * 10000 AS HUGEINT) * 10000 + fn) // (2 * fn))
                   ELSE (2 * CAST(fs * 10000 AS HUGEINT) * 10000 + fn) // (2 * fn) END AS DECIMAL(38, 0))
         * CAST(0.00000001 AS DECIMAL(9, 8)) AS DECIMAL(22, 8)) AS mov_avg_pr
  FROM framed
), closes AS (
  SELECT trade_dt, symbol, max(event_tm) AS last_trade_tm, arg_max(mov_avg_pr, event_tm) AS close_pr
  FROM avgd GROUP BY trade_dt, symbol
), tdates AS (
  SELECT DISTINCT trade_dt FROM trades WHERE trade_dt IS NOT NULL
), alldates AS (
  SELECT DISTINCT trade_dt FROM latest WHERE trade_dt IS NOT NULL
), priors AS (
  SELECT a.trade_dt, (SELECT max(t.trade_dt) FROM tdates t WHERE t.trade_dt < a.trade_dt) AS prior_dt
  FROM alldates a
), timeline AS (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
         CASE WHEN rec_type = 'T' THEN 0 ELSE 1 END AS is_quote, bid_pr, bid_size, ask_pr, ask_size,
         CASE WHEN rec_type = 'T' THEN {'p': trade_pr, 'a': mov_avg_pr} END AS tr
  FROM (SELECT * FROM avgd UNION ALL BY NAME SELECT * FROM quotes)
), peers AS (
  SELECT *, first_value(CASE WHEN event_tm IS NOT NULL THEN tr END) OVER (
      PARTITION BY trade_dt, symbol, event_tm
      ORDER BY is_quote, event_seq_nb DESC NULLS LAST, exchange DESC NULLS LAST) AS wtr
  FROM timeline
), filled AS (
  SELECT *,
    CASE WHEN event_tm IS NULL THEN NULL ELSE last_value(wtr IGNORE NULLS) OVER (
      PARTITION BY trade_dt, symbol
      ORDER BY event_tm ASC NULLS FIRST, is_quote, event_seq_nb ASC NULLS FIRST, exchange ASC NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS last_tr
  FROM peers
)
