-- Best bid and offer across venues at each latest quote (DuckDB).
WITH {{latest}}, q AS (
  SELECT *, coalesce(CAST(trade_dt AS VARCHAR), '~') AS d, coalesce(symbol, '~null~') AS s, coalesce(exchange, '~null~') AS x
  FROM quotes
), w AS (
  SELECT d, s, x, event_tm AS st, bid_pr AS sb, ask_pr AS sa FROM (
    SELECT *, row_number() OVER (PARTITION BY d, s, x, event_tm ORDER BY event_seq_nb DESC NULLS LAST) AS rn
    FROM q WHERE event_tm IS NOT NULL) WHERE rn = 1
), venues AS (SELECT DISTINCT d, s, x FROM w
), pairs AS (
  SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.d, q.s, v.x AS vx, row_number() OVER () AS pid
  FROM q JOIN venues v ON v.d = q.d AND v.s = q.s
), standing AS (
  SELECT p.*, w.sb, w.sa FROM pairs p ASOF LEFT JOIN w ON p.d = w.d AND p.s = w.s AND p.vx = w.x AND p.event_tm >= w.st
), qs AS (SELECT DISTINCT trade_dt, symbol, exchange, event_tm, event_seq_nb FROM q
), best AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, max(sb) AS best_bid, min(sa) AS best_ask
  FROM standing GROUP BY ALL
), cnt AS (
  SELECT s.trade_dt, s.symbol, s.exchange, s.event_tm, s.event_seq_nb,
         count(*) FILTER (WHERE s.sb = b.best_bid) AS bid_exchanges, count(*) FILTER (WHERE s.sa = b.best_ask) AS ask_exchanges
  FROM (SELECT DISTINCT trade_dt, symbol, exchange, event_tm, event_seq_nb, vx, sb, sa FROM standing) s
  JOIN best b ON s.trade_dt IS NOT DISTINCT FROM b.trade_dt AND s.symbol IS NOT DISTINCT FROM b.symbol
    AND s.exchange IS NOT DISTINCT FROM b.exchange AND s.event_tm IS NOT DISTINCT FROM b.event_tm
    AND s.event_seq_nb IS NOT DISTINCT FROM b.event_seq_nb
  GROUP BY ALL
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
       CASE WHEN q.event_tm IS NULL THEN q.bid_pr ELSE b.best_bid END AS best_bid,
       CASE WHEN q.event_tm IS NULL THEN q.ask_pr ELSE b.best_ask END AS best_ask,
       CASE WHEN q.event_tm IS NULL THEN CAST(q.bid_pr IS NOT NULL AS BIGINT) ELSE coalesce(c.bid_exchanges, 0) END AS bid_exchanges,
       CASE WHEN q.event_tm IS NULL THEN CAST(q.ask_pr IS NOT NULL AS BIGINT) ELSE coalesce(c.ask_exchanges, 0) END AS ask_exchanges
FROM quotes q
LEFT JOIN best b ON q.trade_dt IS NOT DISTINCT FROM b.trade_dt AND q.symbol IS NOT DISTINCT FROM b.symbol
    AND q.exchange IS NOT DISTINCT FROM b.exchange AND q.event_tm IS NOT DISTINCT FROM b.event_tm
    AND q.event_seq_nb IS NOT DISTINCT FROM b.event_seq_nb
LEFT JOIN cnt c ON q.trade_dt IS NOT DISTINCT FROM c.trade_dt AND q.symbol IS NOT DISTINCT FROM c.symbol
    AND q.exchange IS NOT DISTINCT FROM c.exchange AND q.event_tm IS NOT DISTINCT FROM c.event_tm
    AND q.event_seq_nb IS NOT DISTINCT FROM c.event_seq_nb
