"""Reports in SQL over the stored tables by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.common import eod_classes
from tickflow.plans.analytics import enrich_quotes
from tickflow.session import stage_table
from tickflow.sources.views import register_frames

QUOTE_MOVEMENT = """
WITH moved AS (
  SELECT trade_dt, symbol, count(*) AS quotes, max(bid_pr_mv) AS max_bid_mv, min(ask_pr_mv) AS min_ask_mv,
         count_if(bid_pr > last_mov_avg_pr) AS above_avg, count_if(ask_pr < last_mov_avg_pr) AS below_avg
  FROM quote_trade_analytical WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL GROUP BY trade_dt, symbol
), traded AS (
  SELECT trade_dt, symbol, count(*) AS trades FROM latest_trade GROUP BY trade_dt, symbol
), quoted AS (
  SELECT trade_dt, symbol, count(DISTINCT exchange) AS exchanges FROM latest_quote GROUP BY trade_dt, symbol
)
SELECT trade_dt, symbol, quotes, coalesce(trades, 0) AS trades, coalesce(exchanges, 0) AS exchanges,
       max_bid_mv, min_ask_mv, above_avg, below_avg
FROM moved LEFT JOIN traded USING (trade_dt, symbol) LEFT JOIN quoted USING (trade_dt, symbol)
"""


def register_analytics(spark: SparkSession, root: str) -> None:
    """Name the latest trades and quotes and the enriched quotes, for SQL of any kind."""
    trades, quotes = eod_classes(spark, root)
    enriched = stage_table(enrich_quotes(trades, quotes), "quote-trade-analytical")
    register_frames({"latest_trade": trades, "latest_quote": quotes, "quote_trade_analytical": enriched})


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Quote movement of each symbol-day, as one SQL query over the named tables."""
    register_analytics(spark, root)
    return spark.sql(QUOTE_MOVEMENT)
