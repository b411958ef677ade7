"""Stored-table jobs, pipelines and streams agree with the in-memory jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickflow.jobs import events, feeds, storage, streams
from tickflow.plans import eod as pe
from tickflow.operators.corrections import latest_events
from tickflow.schema import EVENT_COLUMNS, event_schema
from tickflow.session import fresh_work_path
from tickflow.sources import tables as st
from tests.helpers import assert_same_rows


def rows(df):
    return df.collect()


def test_stream_ingest_equals_batch_ingest(spark, sf_mid):
    assert_same_rows(rows(streams.stream_ingest_feeds(spark, sf_mid)),
                     rows(feeds.ingest_feeds_in_memory(spark, sf_mid)), "stream ingest")


def test_ingest_feeds_stored_equals_in_memory(spark, sf_mid):
    assert_same_rows(rows(feeds.ingest_feeds(spark, sf_mid)),
                     rows(feeds.ingest_feeds_in_memory(spark, sf_mid)), "ingest")


def test_stream_quarantine_equals_batch_quarantine(spark, sf_mid):
    batch = feeds.quarantine_bad_lines(spark, sf_mid)
    stream = streams.stream_quarantine_bad_lines(spark, sf_mid)
    assert_same_rows(rows(stream), rows(batch), "quarantine")
    assert batch.where(F.col("reject_reason").isNull()).count() == 0


def test_quarantine_plus_good_lines_make_all_lines(spark, sf_mid):
    bad = feeds.quarantine_bad_lines(spark, sf_mid).count()
    staged = feeds.ingest_feeds_in_memory(spark, sf_mid)
    good = staged.where(F.col("rec_type") != "B").count()
    assert bad + good == staged.count()


def test_strict_ingest_fails_on_malformed_lines(spark, sf_mid):
    # The feeds hold blank lines and invalid JSON, so the strict job refuses them.
    assert feeds.strict_ingest_feeds(spark, sf_mid).count() == 0


def test_strict_ingest_accepts_unknown_types(spark):
    # Lines made up for the test: one trade and one line of another record type.
    lines = [("f.csv", 1, "2020-08-05,2020-08-05 17:00:00.0,T,AAA,2020-08-05 15:00:00.0,1,NYSE,90.00"),
             ("f.csv", 2, "2020-08-05,2020-08-05 17:00:00.0,X,AAA")]
    csv = spark.createDataFrame(lines, "file_name string, line_no int, value string")
    js = spark.createDataFrame([("f.json", 1, '{"event_type":"X"}')], "file_name string, line_no int, value string")
    from tickflow.plans.ingest import MalformedFeedError, run_strict_ingest

    out = fresh_work_path(spark, "strict")
    run_strict_ingest(spark, csv, js, out)
    got = sorted(r.rec_type for r in st.read_events(spark, out).collect())
    assert got == ["B", "B", "T"]
    bad = spark.createDataFrame([("g.csv", 1, "")], "file_name string, line_no int, value string")
    with pytest.raises(MalformedFeedError):
        run_strict_ingest(spark, bad, js, fresh_work_path(spark, "strict"))


def test_ingest_and_eod_load_equals_eod_of_ingest(spark, sf_mid):
    staged = feeds.ingest_feeds_in_memory(spark, sf_mid)
    assert_same_rows(rows(storage.ingest_and_eod_load(spark, sf_mid)), rows(latest_events(staged)), "ingest+eod")


def test_eod_load_is_idempotent(spark, sf_mid):
    first = storage.eod_load(spark, sf_mid)
    again = latest_events(first.withColumn("partition", F.col("rec_type")))
    assert_same_rows(rows(again), rows(first), "idempotent")


def test_sink_by_record_class_twice_keeps_content(spark, sf_small):
    from tickflow.jobs.common import tick_events

    out = fresh_work_path(spark, "staged")
    ev = tick_events(spark, sf_small)
    st.write_by_record_class(ev, out)
    st.write_by_record_class(ev, out)
    assert_same_rows(rows(st.read_events(spark, out)), rows(ev), "staged twice")


def test_reloading_a_batch_of_dates_equals_one_clean_run(spark, sf_small):
    got = storage.eod_reload_dates(spark, sf_small)
    from tickflow.jobs.common import tick_events

    ev = tick_events(spark, sf_small)
    dates = [r.trade_dt for r in ev.where("trade_dt is not null").select("trade_dt").distinct()
             .orderBy(F.desc("trade_dt")).limit(2).collect()]
    expected = latest_events(ev).where(F.col("trade_dt").isin(dates))
    assert_same_rows(rows(got), rows(expected), "reload")


def test_merge_is_order_free_and_idempotent(spark, sf_small):
    from tickflow.jobs.common import late_ticks, tick_events
    from tickflow.operators.corrections import merge_latest

    ev, late = tick_events(spark, sf_small), late_ticks(spark, sf_small)
    a = merge_latest(latest_events(ev), latest_events(late))
    b = merge_latest(latest_events(late), latest_events(ev))
    c = merge_latest(a, latest_events(late))
    assert_same_rows(rows(a), rows(b), "order")
    assert_same_rows(rows(a), rows(c), "twice")
    assert_same_rows(rows(storage.merge_late_ticks(spark, sf_small)), rows(a), "stored merge")


def test_staged_columns(spark, sf_small):
    assert feeds.ingest_feeds(spark, sf_small).columns == EVENT_COLUMNS


def events_of(spark, root):
    from tickflow.jobs.common import tick_events

    return tick_events(spark, root)


def test_a_merge_stopped_while_replacing_a_date_is_finished_by_a_repeat(spark, sf_small, tmp_path, monkeypatch):
    import shutil

    from tickflow.jobs.common import late_ticks, tick_events
    from tickflow.operators.corrections import merge_latest

    before, late = latest_events(tick_events(spark, sf_small)), late_ticks(spark, sf_small)
    places = (str(tmp_path / "t"), str(tmp_path / "q"))
    pe.write_eod(before, *places)

    def stop(rows, trade_root, quote_root):
        # The old rows of a date are gone and the new ones not yet there.
        shutil.rmtree(f"{trade_root}/trade_dt=2025-06-10")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(pe, "write_eod", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            pe.run_merge_late(spark, late, *places, str(tmp_path / "staging"))
    pe.run_merge_late(spark, late, *places, str(tmp_path / "staging"))
    assert_same_rows(rows(pe.read_eod(spark, *places)), rows(merge_latest(before, latest_events(late))), "resumed merge")


def test_affected_dates_compare_only_events_of_the_late_batch(spark):
    def trades(*rows):
        columns = "rec_type string, trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, arrival_tm timestamp_ntz, trade_pr decimal(18,4)"
        made = [("T", dt.date(2025, 6, day), "A", None, dt.datetime(2025, 6, day, 10), 1, dt.datetime(2025, 6, day, arrived), Decimal(price)) for day, arrived, price in rows]
        empty = spark.createDataFrame([], event_schema())
        return empty.unionByName(spark.createDataFrame(made, columns), allowMissingColumns=True)

    # The first day has a correction already, and the late batch repeats the last day unchanged.
    events = trades((2, 11, 5), (2, 12, 6), (3, 11, 5), (4, 11, 5), (5, 11, 5))
    late = trades((3, 12, 7), (5, 11, 5))
    found = pe.affected_dates(events, latest_events(events.unionByName(late)), late)
    assert sorted(r.trade_dt.day for r in found.collect()) == [3, 4]
