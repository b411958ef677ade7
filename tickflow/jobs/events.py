"""Jobs over the staged events: corrections, audits and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.time import MICROS_PER_MINUTE, micros
from tickflow.jobs.common import eod, tick_events
from tickflow.operators import corrections as c
from tickflow.schema import EVENT_COLUMNS, QUOTE, SERIES, TRADE


def latest_trades(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each trade event, 8 end-of-day trade columns."""
    return c.latest_trades(tick_events(spark, root))


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each quote event, 11 end-of-day quote columns."""
    return c.latest_quotes(tick_events(spark, root))


def eod_load(spark: SparkSession, root: str) -> DataFrame:
    """Latest trades and quotes in one frame (the rows the end-of-day load stores)."""
    return eod(spark, root)


def max_arrival_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest arrival time per class and event key."""
    return c.max_arrival_per_key(tick_events(spark, root))


def latest_arrival_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose arrival equals the latest arrival of some key of their class."""
    return c.latest_arrival_semi_join(tick_events(spark, root))


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Corrected events: versions, first and last arrival, first and kept price."""
    return c.correction_audit(tick_events(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Exact redeliveries of trade and quote rows with their number of copies."""
    return c.duplicate_deliveries(tick_events(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol-day, kept events that arrived after their trade date ended."""
    rows = eod(spark, root)
    late = rows.where(F.to_date(F.col("arrival_tm")) > F.col("trade_dt"))
    delay = F.floor((micros(F.col("arrival_tm")) - micros(F.col("event_tm"))) / F.lit(MICROS_PER_MINUTE))
    return late.groupBy(*SERIES).agg(
        F.count(F.when(F.col("rec_type") == TRADE, 1)).alias("late_trades"),
        F.count(F.when(F.col("rec_type") == QUOTE, 1)).alias("late_quotes"),
        F.max(delay).cast("long").alias("max_delay_minutes"),
    )


def scan_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """All staged rows of the latest trade date.

    The date is one aggregate value; it is then applied as a literal filter
    that Spark pushes into the Parquet scan (row groups of other dates are
    skipped, and on a table partitioned by date other folders are pruned).
    """
    events = tick_events(spark, root)
    last = events.agg(F.max("trade_dt").alias("d")).first()["d"]
    return events.where(F.col("trade_dt") == F.lit(last)).select(*EVENT_COLUMNS)


def scan_record_class(spark: SparkSession, root: str) -> DataFrame:
    """The staged trades only (class T)."""
    events = tick_events(spark, root)
    return events.where(F.col("partition") == F.lit(TRADE)).select(*EVENT_COLUMNS)


def symbol_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw symbols that differ from another only in letter case or end spaces."""
    rows = tick_events(spark, root).where(F.col("rec_type").isin(TRADE, QUOTE) & F.col("symbol").isNotNull())
    per_symbol = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("events"))
    normed = per_symbol.withColumn("symbol_norm", F.upper(F.trim(F.col("symbol"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("symbol_norm"))
    return (normed.withColumn("__variants", variants)
            .where(F.col("__variants") > 1)
            .select("symbol", "symbol_norm", "events"))


def daily_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol-day: staged and kept trade and quote counts, venues, first and last time."""
    events = tick_events(spark, root).where(F.col("rec_type").isin(TRADE, QUOTE))
    staged = events.groupBy(*SERIES).agg(
        F.count(F.when(F.col("rec_type") == TRADE, 1)).alias("staged_trades"),
        F.count(F.when(F.col("rec_type") == QUOTE, 1)).alias("staged_quotes"),
    )
    kept = c.latest_events(events).groupBy(*SERIES).agg(
        F.count(F.when(F.col("rec_type") == TRADE, 1)).alias("kept_trades"),
        F.count(F.when(F.col("rec_type") == QUOTE, 1)).alias("kept_quotes"),
        F.count_distinct("exchange").alias("exchanges"),
        F.min("event_tm").alias("first_event_tm"),
        F.max("event_tm").alias("last_event_tm"),
    )
    from tickflow.operators.joins import join_null_safe

    out = join_null_safe(staged, kept, SERIES, "left")
    return out.select(
        *SERIES, "staged_trades", "kept_trades", "staged_quotes", "kept_quotes",
        "exchanges", "first_event_tm", "last_event_tm",
    )

