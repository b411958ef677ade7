-- Price bars of about 10,000 traded shares each (DuckDB), from one running sum over each symbol-day.
WITH {{sized}}, n AS (
  SELECT *, coalesce(sum(trade_size) OVER (PARTITION BY trade_dt, symbol
              ORDER BY event_tm, event_seq_nb ASC NULLS FIRST, exchange ASC NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT // 10000 AS bar,
            row_number() OVER (PARTITION BY trade_dt, symbol
              ORDER BY event_tm, event_seq_nb ASC NULLS FIRST, exchange ASC NULLS FIRST) AS place
  FROM sized
), b AS (
  SELECT trade_dt, symbol, bar, min(event_tm) AS start_tm, max(event_tm) AS end_tm, arg_min(trade_pr, place) AS open_pr,
         max(trade_pr) AS high_pr, min(trade_pr) AS low_pr, arg_max(trade_pr, place) AS last_pr, count(*) AS trades,
         sum(trade_size)::BIGINT AS volume, sum(CAST(trade_pr * 10000 AS HUGEINT) * trade_size) AS units
  FROM n GROUP BY ALL
)
SELECT * EXCLUDE (units),
       CASE WHEN volume > 0 THEN CAST(CAST((2 * CAST(units AS HUGEINT) * 10000 + volume) // (2 * volume) AS DECIMAL(38, 0))
            * CAST(0.00000001 AS DECIMAL(9, 8)) AS DECIMAL(22, 8)) END AS vwap
FROM b
