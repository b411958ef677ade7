-- Kept events that arrived after their trade date, per symbol-day (DuckDB).
WITH {{latest}}
SELECT trade_dt, symbol, count(*) FILTER (WHERE rec_type = 'T') AS late_trades,
       count(*) FILTER (WHERE rec_type = 'Q') AS late_quotes,
       CAST(max(floor((epoch_us(arrival_tm) - epoch_us(event_tm)) / 60000000.0)) AS BIGINT) AS max_delay_minutes
FROM latest WHERE CAST(arrival_tm AS DATE) > trade_dt
GROUP BY trade_dt, symbol
