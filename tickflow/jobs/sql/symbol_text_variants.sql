-- Symbols differing only in case or end spaces (DuckDB).
WITH s AS (
  SELECT symbol, count(*) AS events FROM tick_events WHERE rec_type IN ('T', 'Q') AND symbol IS NOT NULL GROUP BY symbol
), n AS (SELECT *, upper(trim(symbol, ' ')) AS symbol_norm FROM s)
SELECT symbol, symbol_norm, events FROM n
WHERE symbol_norm IN (SELECT symbol_norm FROM n GROUP BY symbol_norm HAVING count(*) > 1)
