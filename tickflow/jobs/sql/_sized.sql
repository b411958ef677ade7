sized AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST) AS rn
    FROM sized_trades)
  WHERE rn = 1 AND symbol IS NOT NULL AND event_tm IS NOT NULL AND trade_pr IS NOT NULL AND trade_size >= 0
)
