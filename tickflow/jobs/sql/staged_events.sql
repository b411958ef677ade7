-- The staged event table as stored (DuckDB).
SELECT * FROM tick_events
