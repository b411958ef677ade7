-- Volatility of each symbol-day from five-minute returns (DuckDB), over every mark of the clock.
WITH {{latest}}, t AS (
  SELECT trade_dt, symbol, event_tm, arg_max(trade_pr, (coalesce(event_seq_nb, -2147483648), coalesce(exchange, ''))) AS p
  FROM trades WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL AND event_tm IS NOT NULL AND trade_pr > 0 GROUP BY ALL
), span AS (
  SELECT trade_dt, symbol, time_bucket(INTERVAL 5 MINUTES, min(event_tm) + INTERVAL 299999999 MICROSECONDS) AS a,
         time_bucket(INTERVAL 5 MINUTES, max(event_tm) + INTERVAL 299999999 MICROSECONDS) AS b
  FROM t GROUP BY ALL
), marks AS (
  SELECT trade_dt, symbol, unnest(generate_series(a, b, INTERVAL 5 MINUTES)) AS mark FROM span
), priced AS (
  SELECT m.*, t.p FROM marks m ASOF LEFT JOIN t ON m.trade_dt = t.trade_dt AND m.symbol = t.symbol AND m.mark >= t.event_tm
), r AS (
  SELECT trade_dt, symbol, ln(p::DOUBLE / lag(p::DOUBLE) OVER (PARTITION BY trade_dt, symbol ORDER BY mark)) AS r FROM priced
)
SELECT trade_dt, symbol, count(r) AS returns, sqrt(coalesce(sum(r * r), 0)) AS realized_vol, coalesce(max(abs(r)), 0) AS max_move
FROM r GROUP BY ALL
