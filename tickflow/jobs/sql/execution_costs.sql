-- Cost and five-minute impact of trading per exchange (DuckDB): one ASOF lookup per trade, exchange and time.
WITH {{latest}}, {{sized}}, q AS (
  SELECT trade_dt, symbol, coalesce(exchange, '~null~') AS x, event_tm, bid_pr, ask_pr FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC NULLS LAST) AS rn
    FROM quotes WHERE event_tm IS NOT NULL AND trade_dt IS NOT NULL AND symbol IS NOT NULL) WHERE rn = 1
), venues AS (SELECT DISTINCT trade_dt, symbol, x FROM q
), t AS (SELECT *, row_number() OVER () AS id FROM sized
), asked AS (
  SELECT t.id, t.trade_dt, t.symbol, k, t.event_tm + k * INTERVAL 5 MINUTES AS tm, x
  FROM t JOIN venues USING (trade_dt, symbol) CROSS JOIN (VALUES (0), (1)) AS s(k)
), mids AS (
  SELECT a.id, a.k, (max(q.bid_pr) + min(q.ask_pr)) * 0.5 AS mid
  FROM asked a ASOF LEFT JOIN q ON a.trade_dt = q.trade_dt AND a.symbol = q.symbol AND a.x = q.x AND a.tm >= q.event_tm
  GROUP BY ALL
), m AS (
  SELECT t.*, a.mid, b.mid AS mid5 FROM t LEFT JOIN mids a ON a.id = t.id AND a.k = 0 LEFT JOIN mids b ON b.id = t.id AND b.k = 1
)
SELECT trade_dt, symbol, exchange, count(*) AS trades, sum(trade_size)::BIGINT AS volume,
       coalesce(sum(trade_size) FILTER (WHERE mid IS NOT NULL), 0)::BIGINT AS quoted_volume,
       CAST(sum(trade_size * abs(trade_pr - mid)) AS DECIMAL(38, 5)) AS cost,
       CAST(sum(trade_size * (mid5 - mid) * sign(trade_pr - mid)) AS DECIMAL(38, 5)) AS impact,
       CASE WHEN sum(trade_size * mid) <> 0 THEN 10000 * CAST(sum(trade_size * abs(trade_pr - mid)) AS DOUBLE) / CAST(sum(trade_size * mid) AS DOUBLE) END AS cost_bps
FROM m GROUP BY ALL
