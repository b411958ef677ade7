"""tickflow: trade and quote analytics as composable Spark DataFrame jobs.

The package turns raw CSV and JSON market feeds into one typed event table,
applies late corrections, stores trades and quotes by trade date and derives
quote analytics (moving averages, as-of last trade, prior-day close, bid and
ask movement) plus market-quality reports.  Every function takes and returns
DataFrames; the caller owns the SparkSession.  Importing has no side effects.
"""

__all__ = ["schema"]
