"""Jobs that store tables and read them back: sinks, reruns, pipelines, late merges.

Outputs go below the session's checkpoint folder, one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.jobs.common import csv_lines, json_lines, late_ticks, tick_events
from tickflow.operators.corrections import latest_events, latest_trades
from tickflow.plans import analytics as pa
from tickflow.plans import eod as pe
from tickflow.plans.ingest import run_ingest
from tickflow.session import fresh_work_path
from tickflow.sources import tables as st


def sink_by_record_class(spark: SparkSession, root: str) -> DataFrame:
    """The staged table written one folder per class and read back."""
    out = fresh_work_path(spark, "staged")
    st.write_by_record_class(tick_events(spark, root), out)
    return st.read_events(spark, out)


def sink_by_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest trades written one folder per trade date and read back."""
    out = fresh_work_path(spark, "latest_trade")
    st.write_by_trade_date(latest_trades(tick_events(spark, root)), out)
    return st.read_eod_trades(spark, out)


def sink_analytical(spark: SparkSession, root: str) -> DataFrame:
    """Enriched quotes written one folder per date and read back."""
    out = fresh_work_path(spark, "quote-trade-analytical")
    from tickflow.operators.corrections import split_classes

    trades, quotes = split_classes(latest_events(tick_events(spark, root)))
    st.write_analytical(pa.enrich_quotes(trades, quotes), out)
    return st.read_enriched(spark, out)


def _load_eod(spark: SparkSession, events: DataFrame) -> tuple[str, str]:
    base = fresh_work_path(spark, "eod")
    trade_root, quote_root = f"{base}/latest_trade", f"{base}/latest_quote"
    pe.write_eod(latest_events(events), trade_root, quote_root)
    return trade_root, quote_root


def _greatest_dates(events: DataFrame, n: int) -> list:
    rows = (events.where(F.col("trade_dt").isNotNull()).select("trade_dt").distinct()
            .orderBy(F.desc("trade_dt")).limit(n).collect())
    return [r.trade_dt for r in rows]


def eod_load(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day load stored by trade date and read back as one frame."""
    trade_root, quote_root = _load_eod(spark, tick_events(spark, root))
    return pe.read_eod(spark, trade_root, quote_root)


def eod_reload_dates(spark: SparkSession, root: str) -> DataFrame:
    """Reload the two latest trade dates over an existing load; read those dates back."""
    events = tick_events(spark, root)
    trade_root, quote_root = _load_eod(spark, events)
    batch_dates = _greatest_dates(events, 2)
    batch = events.where(F.col("trade_dt").isin(batch_dates))
    pe.write_eod(latest_events(batch), trade_root, quote_root)
    return pe.read_eod(spark, trade_root, quote_root).where(F.col("trade_dt").isin(batch_dates))


def analytics_rerun_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-run the analytics of the latest trade date and read that date back.

    ``out`` is the folder of stored output, of which only that date is replaced.
    """
    events = tick_events(spark, root)
    out = out or fresh_work_path(spark, "quote-trade-analytical")
    last = _greatest_dates(events, 1)
    # Only that date and the trading day before it can change the result.
    earlier = events.where((F.col("rec_type") == "T") & (F.col("trade_dt") < F.lit(last[0]))) if last else events
    needed = last + _greatest_dates(earlier, 1)
    trade_root, quote_root = _load_eod(spark, events.where(F.col("trade_dt").isin(needed)))
    pa.run_analytics_for_dates(spark, trade_root, quote_root, out, last)
    return st.read_enriched(spark, out).where(F.col("trade_dt").isin(last))


def ingest_and_eod_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines to staged events, then to end-of-day trades and quotes, read back."""
    base = fresh_work_path(spark, "pipeline")
    staged = f"{base}/partitioned_trade_data"
    run_ingest(spark, csv_lines(spark, root), json_lines(spark, root), staged)
    pe.run_eod_load(spark, staged, f"{base}/latest_trade", f"{base}/latest_quote")
    return pe.read_eod(spark, f"{base}/latest_trade", f"{base}/latest_quote")


def end_to_end_quotes(spark: SparkSession, root: str) -> DataFrame:
    """All three stages from raw lines to enriched quotes, each stored; read back."""
    base = fresh_work_path(spark, "pipeline")
    staged = f"{base}/partitioned_trade_data"
    run_ingest(spark, csv_lines(spark, root), json_lines(spark, root), staged)
    pe.run_eod_load(spark, staged, f"{base}/latest_trade", f"{base}/latest_quote")
    pa.run_analytics(spark, f"{base}/latest_trade", f"{base}/latest_quote", f"{base}/quote-trade-analytical")
    return st.read_enriched(spark, f"{base}/quote-trade-analytical")


def merge_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day tables after upserting the late batch, read back whole."""
    trade_root, quote_root = _load_eod(spark, tick_events(spark, root))
    pe.run_merge_late(spark, late_ticks(spark, root), trade_root, quote_root, fresh_work_path(spark, "merge-staging"))
    return pe.read_eod(spark, trade_root, quote_root)


def dates_affected_by_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Trade dates whose enriched quotes change when the late batch is merged."""
    before = latest_events(tick_events(spark, root))
    late = late_ticks(spark, root)
    return pe.affected_dates(before, pe.merge_late_batch(before, late), late)


def analytics_after_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Enriched quotes after the late merge, recomputing only the affected dates."""
    events = tick_events(spark, root)
    trade_root, quote_root = _load_eod(spark, events)
    out = fresh_work_path(spark, "quote-trade-analytical")
    pa.run_analytics(spark, trade_root, quote_root, out)
    late = late_ticks(spark, root)
    pe.run_merge_late(spark, late, trade_root, quote_root, fresh_work_path(spark, "merge-staging"))
    after = pe.read_eod(spark, trade_root, quote_root)
    dates = [r.trade_dt for r in pe.affected_dates(events, after, late, keep_null=True).collect()]
    pa.run_analytics_for_dates(spark, trade_root, quote_root, out, dates)
    return st.read_enriched(spark, out)

