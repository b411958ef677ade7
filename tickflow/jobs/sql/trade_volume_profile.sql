-- Volume, average price and price range per symbol-day and hour (DuckDB).
WITH {{sized}}, h AS (
  SELECT trade_dt, symbol, date_trunc('hour', event_tm) AS hour, count(*) AS trades, sum(trade_size)::BIGINT AS volume,
         min(trade_pr) AS low_pr, max(trade_pr) AS high_pr, sum(CAST(trade_pr * 10000 AS HUGEINT) * trade_size) AS units
  FROM sized GROUP BY ALL
)
SELECT trade_dt, symbol, hour, trades, volume, low_pr, high_pr,
       CASE WHEN volume > 0 THEN CAST(CAST((2 * CAST(units AS HUGEINT) * 10000 + volume) // (2 * volume) AS DECIMAL(38, 0))
            * CAST(0.00000001 AS DECIMAL(9, 8)) AS DECIMAL(22, 8)) END AS vwap,
       CASE WHEN sum(volume) OVER d > 0 THEN volume / CAST(sum(volume) OVER d AS DOUBLE) END AS volume_share
FROM h WINDOW d AS (PARTITION BY trade_dt, symbol)
