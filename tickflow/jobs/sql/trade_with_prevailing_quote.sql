-- Each latest trade with the prevailing quote of its venue (DuckDB).
WITH {{latest}}, qw AS (
  SELECT * FROM (
    SELECT coalesce(CAST(trade_dt AS VARCHAR), '~') AS d, coalesce(symbol, '~null~') AS s, coalesce(exchange, '~null~') AS x,
           event_tm AS quote_tm, bid_pr, ask_pr,
           row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC NULLS LAST) AS rn
    FROM quotes WHERE event_tm IS NOT NULL) WHERE rn = 1
), t AS (
  SELECT *, coalesce(CAST(trade_dt AS VARCHAR), '~') AS d, coalesce(symbol, '~null~') AS s, coalesce(exchange, '~null~') AS x FROM trades
)
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr, qw.quote_tm, qw.bid_pr, qw.ask_pr
FROM t ASOF LEFT JOIN qw ON t.d = qw.d AND t.s = qw.s AND t.x = qw.x AND t.event_tm >= qw.quote_tm
