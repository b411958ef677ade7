-- Daily quote quality per symbol (DuckDB).
WITH {{latest}}, s AS (
  SELECT trade_dt, symbol, count(*) AS quotes, sum(ask_pr - bid_pr) AS ss, count(ask_pr - bid_pr) AS sn,
         min(ask_pr - bid_pr) AS min_spread, max(ask_pr - bid_pr) AS max_spread,
         count(*) FILTER (WHERE ask_pr = bid_pr) AS locked, count(*) FILTER (WHERE ask_pr < bid_pr) AS crossed,
         avg(bid_size) AS avg_bid_size, avg(ask_size) AS avg_ask_size
  FROM quotes GROUP BY trade_dt, symbol)
SELECT trade_dt, symbol, quotes,
  CAST(CAST(CASE WHEN sn = 0 THEN NULL
                 WHEN ss < 0 THEN -((2 * CAST(-ss * 10000 AS HUGEINT) * 10000 + sn) // (2 * sn))
                 ELSE (2 * CAST(ss * 10000 AS HUGEINT) * 10000 + sn) // (2 * sn) END AS DECIMAL(38, 0))
       * CAST(0.00000001 AS DECIMAL(9, 8)) AS DECIMAL(23, 8)) AS avg_spread,
  CAST(min_spread AS DECIMAL(19, 4)) AS min_spread, CAST(max_spread AS DECIMAL(19, 4)) AS max_spread,
  locked, crossed, avg_bid_size, avg_ask_size
FROM s
