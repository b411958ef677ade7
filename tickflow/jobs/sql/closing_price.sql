-- Close per symbol-day: moving average at the last trade (DuckDB).
WITH {{latest}}
SELECT trade_dt, symbol, last_trade_tm, close_pr FROM closes
