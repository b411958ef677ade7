-- Staged trades (DuckDB).
SELECT * FROM tick_events WHERE partition = 'T'
