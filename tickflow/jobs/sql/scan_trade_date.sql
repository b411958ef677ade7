-- Staged rows of the greatest trade date (DuckDB).
SELECT * FROM tick_events WHERE trade_dt = (SELECT max(trade_dt) FROM tick_events)
