"""Streams survive restarts: a second start on the same checkpoint adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickflow.jobs import feeds, streams
from tickflow.jobs.common import table_path, tick_events
from tickflow.operators.corrections import latest_events
from tickflow.session import fresh_work_path
from tickflow.sources import tables as st
from tickflow.streaming.feeds import start_stream_ingest, start_stream_quarantine
from tickflow.streaming.sources import stream_events, stream_line_table
from tickflow.streaming.tables import EodUpsert, read_current_eod, start_eod_upsert
from tests.helpers import assert_same_rows


def test_restarted_ingest_neither_loses_nor_repeats(spark, sf_small):
    base = fresh_work_path(spark, "stream-restart")
    for _ in range(2):
        c = stream_line_table(spark, table_path(sf_small, "csv_lines"))
        j = stream_line_table(spark, table_path(sf_small, "json_lines"))
        start_stream_ingest(spark, c, j, f"{base}/staged", f"{base}/checkpoint").awaitTermination()
    assert_same_rows(st.read_events(spark, f"{base}/staged").collect(),
                     feeds.ingest_feeds_in_memory(spark, sf_small).collect(), "restart")


def test_replayed_upsert_batch_changes_nothing(spark, sf_small):
    base = fresh_work_path(spark, "upsert-replay")
    handler = EodUpsert(f"{base}/t", f"{base}/q", f"{base}/staging")
    events = tick_events(spark, sf_small)
    handler(events, 0)
    handler(events, 0)
    handler(events.where("trade_dt >= '2025-06-10'"), 1)
    assert_same_rows(read_current_eod(spark, handler).collect(), latest_events(events).collect(), "replay")


def test_upsert_in_small_batches_equals_one_load(spark, sf_small):
    base = fresh_work_path(spark, "upsert-batches")
    handler = EodUpsert(f"{base}/t", f"{base}/q", f"{base}/staging")
    stream = stream_events(spark, table_path(sf_small, "tick_events"))
    start_eod_upsert(stream, handler, f"{base}/checkpoint").awaitTermination()
    start_eod_upsert(stream_events(spark, table_path(sf_small, "tick_events")), handler,
                     f"{base}/checkpoint").awaitTermination()
    assert_same_rows(read_current_eod(spark, handler).collect(),
                     latest_events(tick_events(spark, sf_small)).collect(), "batches")


def test_three_batches_and_a_new_stream_over_the_same_folders(spark, sf_small, tmp_path):
    events = tick_events(spark, sf_small)
    events.repartition(3).write.parquet(str(tmp_path / "first"))
    events.where("trade_dt >= '2025-06-10'").withColumn("exchange", F.lit("NEW")).coalesce(1).write.parquet(str(tmp_path / "second"))
    handler = EodUpsert(f"{tmp_path}/t", f"{tmp_path}/q", f"{tmp_path}/staging")
    # Each stream has a checkpoint of its own, so both count their batches from 0.
    for name, batches in (("first", 3), ("second", 1)):
        query = start_eod_upsert(stream_events(spark, str(tmp_path / name), max_files=1), handler, f"{tmp_path}/{name}-checkpoint")
        query.awaitTermination()
        assert len(query.recentProgress) >= batches
    both = spark.read.parquet(str(tmp_path / "first")).unionByName(spark.read.parquet(str(tmp_path / "second")))
    assert_same_rows(read_current_eod(spark, handler).collect(), latest_events(both).collect(), "two streams")


def test_a_stream_job_goes_on_in_its_folder(spark, sf_small, tmp_path):
    for _ in range(2):
        rows = streams.stream_latest_events(spark, sf_small, str(tmp_path / "job"))
        assert_same_rows(rows.collect(), latest_events(tick_events(spark, sf_small)).collect(), "resumed")


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small, tmp_path_factory):
    """The tables, each a folder of several files instead of one file."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("tick_events", "csv_lines", "json_lines"):
        spark.read.parquet(table_path(sf_small, name)).repartition(3).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("job", [
    streams.stream_enriched_quotes,
    streams.stream_ingest_feeds,
    streams.stream_latest_events,
    streams.stream_minute_bars,
    streams.stream_moving_avg,
    streams.stream_quarantine_bad_lines,
])
def test_streams_read_tables_of_several_files(spark, sf_small, folder_tables, job):
    expected = job(spark, sf_small).collect()
    assert expected
    assert_same_rows(job(spark, folder_tables).collect(), expected, job.__name__)


def test_quarantine_stream_parses_before_it_filters(spark, sf_small, tmp_path, capsys):
    c, j = (stream_line_table(spark, table_path(sf_small, name)) for name in ("csv_lines", "json_lines"))
    query = start_stream_quarantine(spark, c, j, f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    query.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter " in line]
    assert filters and not any("value#" in line for line in filters)
    counts = [p["observedMetrics"]["feeds"] for p in query.recentProgress if p["numInputRows"]]
    lines = sum(spark.read.parquet(table_path(sf_small, name)).count() for name in ("csv_lines", "json_lines"))
    assert sum(n["lines"] for n in counts) == lines
    assert sum(n["bad"] for n in counts) == spark.read.parquet(f"{tmp_path}/quarantine").count()
