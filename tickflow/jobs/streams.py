"""Streaming jobs: each runs its stream over all available input, then reads the result back.

The streams use the ``availableNow`` trigger here so a job ends once every
file present has been processed; a deployment runs the same queries with a
processing-time trigger.  ``base`` is the folder of a job's checkpoint and
tables: given the same one again, a job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.common import table_path
from tickflow.operators import market as m
from tickflow.operators import timeline as tl
from tickflow.plans.analytics import prior_dates_of, run_analytics_for_dates
from tickflow.schema import EVENT_KEY, TRADE_COLUMNS
from tickflow.session import fresh_work_path
from tickflow.sources import tables as st
from tickflow.streaming.feeds import start_stream_ingest, start_stream_quarantine
from tickflow.streaming.sources import stream_events, stream_line_table
from tickflow.streaming.tables import EodUpsert, read_current_eod, start_eod_upsert


def _line_streams(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (stream_line_table(spark, table_path(root, "csv_lines")),
            stream_line_table(spark, table_path(root, "json_lines")))


def stream_ingest_feeds(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Staged events produced by streaming both feeds."""
    base = base or fresh_work_path(spark, "stream-ingest")
    c, j = _line_streams(spark, root)
    start_stream_ingest(spark, c, j, f"{base}/staged", f"{base}/checkpoint").awaitTermination()
    return st.read_events(spark, f"{base}/staged")


def stream_quarantine_bad_lines(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Quarantine table filled while streaming both feeds."""
    base = base or fresh_work_path(spark, "stream-quarantine")
    c, j = _line_streams(spark, root)
    start_stream_quarantine(spark, c, j, f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/quarantine")


def _run_upsert(spark: SparkSession, root: str, base: str, on_dates=None) -> EodUpsert:
    handler = EodUpsert(f"{base}/latest_trade", f"{base}/latest_quote", f"{base}/staging", on_dates)
    events = stream_events(spark, table_path(root, "tick_events"))
    start_eod_upsert(events, handler, f"{base}/checkpoint").awaitTermination()
    return handler


def stream_latest_events(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """End-of-day tables kept current by streaming upserts, read back."""
    base = base or fresh_work_path(spark, "stream-eod")
    return read_current_eod(spark, _run_upsert(spark, root, base))


def _trades_of(spark: SparkSession, base: str, dates: list) -> DataFrame:
    return st.scan_trade_date(spark, f"{base}/latest_trade", TRADE_COLUMNS, dates)


def stream_moving_avg(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Moving averages recomputed for the dates each streamed batch touches."""
    base = base or fresh_work_path(spark, "stream-mov-avg")
    out = f"{base}/moving_avg"

    def refresh(session: SparkSession, dates: list) -> None:
        trades = _trades_of(session, base, dates)
        st.write_by_trade_date(tl.moving_avg_price(trades), out)

    _run_upsert(spark, root, base, refresh)
    return spark.read.parquet(out).select(*EVENT_KEY, "trade_pr", "mov_avg_pr", "frame_trades")


def stream_minute_bars(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Minute bars recomputed for the dates each streamed batch touches."""
    base = base or fresh_work_path(spark, "stream-bars")
    out = f"{base}/minute_bars"

    def refresh(session: SparkSession, dates: list) -> None:
        st.write_by_trade_date(m.minute_trade_bars(_trades_of(session, base, dates)), out)

    _run_upsert(spark, root, base, refresh)
    return spark.read.parquet(out).select(
        "trade_dt", "symbol", "minute", "open_pr", "high_pr", "low_pr", "last_pr", "trades"
    )


def stream_enriched_quotes(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Enriched quotes recomputed for the dates each streamed batch can change.

    A batch changes its own dates and every date whose prior trading day is
    one of them (including dates whose prior day is a newly traded date).
    """
    base = base or fresh_work_path(spark, "stream-enriched")
    out = f"{base}/quote-trade-analytical"
    trade_root, quote_root = f"{base}/latest_trade", f"{base}/latest_quote"

    def refresh(session: SparkSession, dates: list) -> None:
        trade_dates = [d for d in st.partition_values(session, trade_root, "trade_dt") if d is not None]
        all_dates = set(trade_dates) | {
            d for d in st.partition_values(session, quote_root, "trade_dt") if d is not None
        }
        touched = set(dates)
        priors = prior_dates_of(trade_dates, sorted(all_dates))
        affected = touched | {d for d, p in priors.items() if p is not None and p in touched}
        run_analytics_for_dates(session, trade_root, quote_root, out, list(affected))

    _run_upsert(spark, root, base, refresh)
    return st.read_enriched(spark, out)

