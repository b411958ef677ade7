"""Plan shapes: no Python evaluation, no nested-loop joins, filters that reach the scan."""

from __future__ import annotations

import pytest

from tickflow.jobs import events, feeds, market
from tickflow.jobs.common import eod_classes
from tickflow.operators.corrections import latest_events
from tickflow.plans import eod as pe
from tickflow.session import fresh_work_path
from tickflow.sources import tables as st

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
     market.best_bid_offer,
    market.trade_with_prevailing_quote, market.trade_price_outliers, events.correction_audit,
    events.latest_arrival_semi_join, feeds.classify_records, feeds.normalize_json_feed,
])
def test_no_python_and_no_nested_loops(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_record_class_scan_prunes_folders(spark, sf_small):
    from tickflow.jobs.common import tick_events

    out = fresh_work_path(spark, "staged")
    st.write_by_record_class(tick_events(spark, sf_small), out)
    plan = plan_of(st.scan_record_class(spark, out, "T"))
    assert "PartitionFilters: [isnotnull(partition" in plan and "(partition#" in plan and "= T)" in plan


def test_trade_date_scan_prunes_folders(spark, sf_small):
    from tickflow.jobs.common import tick_events
    from tickflow.schema import TRADE_COLUMNS
    import datetime as dt

    base = fresh_work_path(spark, "eod")
    pe.write_eod(latest_events(tick_events(spark, sf_small)), f"{base}/t", f"{base}/q")
    df = st.scan_trade_date(spark, f"{base}/t", TRADE_COLUMNS, [dt.date(2025, 6, 13)])
    plan = plan_of(df)
    assert "PartitionFilters: [" in plan and "trade_dt" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r.trade_dt for r in df.collect()} == {dt.date(2025, 6, 13)}


def test_scan_reads_only_needed_columns(spark, sf_small):
    trades, _ = eod_classes(spark, sf_small)
    plan = plan_of(trades.select("trade_dt", "symbol"))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "trade_pr" not in schema and "bid_pr" not in schema


def test_scan_trade_date_pushes_filter(spark, sf_small):
    plan = plan_of(events.scan_trade_date(spark, sf_small))
    assert "PushedFilters: [IsNotNull(trade_dt), EqualTo(trade_dt" in plan


def test_long_series_are_cut_into_ranges_of_bounded_size(spark, tmp_path):
    from collections import Counter

    from tickflow.operators.timeline import time_ranges

    # One symbol has most rows, and most of those within a few minutes.
    second = 1_000_000
    keys = [("HOT", 34_200 * second + k * second // 10) for k in range(4_000)]
    keys += [("HOT", 40_000 * second + k * 30 * second) for k in range(300)] + [("LOW", k * second) for k in range(50)]
    spark.createDataFrame(keys, "symbol string, __key long").write.parquet(str(tmp_path / "rows"))
    rows = time_ranges(spark.read.parquet(str(tmp_path / "rows")), ["symbol"], task_rows=200)
    sizes = Counter((r.symbol, r["__b"]) for r in rows.collect())
    assert sum(sizes.values()) == len(keys)
    assert max(sizes.values()) <= 200 + 10  # ten rows lie in the fullest second
    assert sum(symbol == "LOW" for symbol, _ in sizes) == 1
