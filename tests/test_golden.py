"""A small hand-worked case: frame edges, ties, corrections and a missing close."""

from __future__ import annotations

from decimal import Decimal

from tickflow.operators.corrections import latest_events
from tickflow.plans.ingest import ingest_feeds

# Feed lines made up for the test.
CSV = """2020-08-05,2020-08-05 17:00:00.0,T,AAA,2020-08-05 15:00:00.0,1,NYSE,90.00
2020-08-05,2020-08-05 17:00:00.0,T,AAA,2020-08-05 15:30:00.0,2,NYSE,100.00
2020-08-05,2020-08-05 17:00:00.0,T,AAA,2020-08-05 16:00:00.0,3,NYSE,102.50
2020-08-05,2020-08-05 17:00:00.0,T,BBB,2020-08-05 16:00:00.0,4,NYSE,50.00
2020-08-06,2020-08-06 17:00:00.0,T,AAA,2020-08-06 10:00:00.0,1,NYSE,999.00
2020-08-06,2020-08-06 18:00:00.0,T,AAA,2020-08-06 10:00:00.0,1,NYSE,103.00
2020-08-06,2020-08-06 17:00:00.0,T,AAA,2020-08-06 11:00:00.000001,2,NYSE,107.00,ignored
2020-08-06,2020-08-06 17:00:00.0,Q,AAA,2020-08-06 09:30:00.0,11,NYSE,101.00,100,101.50,200
2020-08-06,2020-08-06 17:00:00.0,Q,AAA,2020-08-06 10:15:00.0,12,NYSE,102.75,100,103.25,200
2020-08-06,2020-08-06 17:00:00.0,Q,AAA,2020-08-06 10:15:00.0,12,NYSE,102.75,100,103.25,200
2020-08-06,2020-08-06 17:00:00.0,Q,AAA,2020-08-06 10:30:00.0,13,NYSE,105.00,100,106.00,200
2020-08-06,2020-08-06 17:00:00.0,Q,AAA,2020-08-06 12:00:00.0,14,NYSE,106.50,100,107.50,200
2020-08-06,2020-08-06 17:00:00.0,Q,BBB,2020-08-06 10:05:00.0,15,NYSE,50.25,100,50.75,200
2020-08-06,2020-08-06 17:00:00.0,X,AAA""".splitlines()

JSON = [
    '{"trade_dt":"2020-08-05","file_tm":"2020-08-05 17:00:00.0","event_type":"T","symbol":"BBB",'
    '"event_tm":"2020-08-05 16:00:00.0","event_seq_nb":1,"exchange":"NASDAQ","price":51.00}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00.0","event_type":"T","symbol":"AAA",'
    '"event_tm":"2020-08-06 10:30:00.0","event_seq_nb":"1","exchange":"NASDAQ","price":"105.50"}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00.0","event_type":"Q","symbol":"CCC",'
    '"event_tm":"2020-08-06 10:10:00.0","event_seq_nb":16,"exchange":"NASDAQ","bid_pr":10.00,'
    '"bid_size":100,"ask_pr":10.10,"ask_size":200}',
    '{"event_type":"X"}',
]


def _lines(spark, rows, name):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(rows)],
                                 "file_name string, line_no int, value string")


def test_literal_semi_join_keeps_superseded_rows(spark):
    from tickflow.operators.corrections import latest_arrival_semi_join

    staged = ingest_feeds(spark, _lines(spark, CSV, "g.csv"), _lines(spark, JSON, "g.json"))
    kept = latest_arrival_semi_join(staged)
    assert kept.where("rec_type = 'T'").count() == 9
    assert kept.where("rec_type = 'Q'").count() == 7


def test_conform_and_views(spark):
    from tickflow.operators.normalize import conform_events
    from tickflow.sources.views import register_frames

    # Rows made up for the test: a trade carrying a stray bid, and a quote.
    rows = spark.createDataFrame(
        [("T", "2020-08-05", "AAA", "X", "2020-08-05 10:00:00", 1, "2020-08-05 11:00:00", "1.23456", "9.9"),
         ("Q", "2020-08-05", "AAA", "X", "2020-08-05 10:00:01", 2, "2020-08-05 11:00:00", None, "1.5")],
        "rec_type string, trade_dt string, symbol string, exchange string, event_tm string, event_seq_nb int, "
        "arrival_tm string, trade_pr string, bid_pr string")
    out = conform_events(rows)
    register_frames({"conformed": out})
    got = {r.rec_type: r for r in spark.sql("SELECT * FROM conformed").collect()}
    assert str(got["T"].trade_pr) == "1.2346" and got["T"].bid_pr is None and got["T"].partition == "T"
    assert str(got["Q"].bid_pr) == "1.5000" and got["Q"].ask_size is None


def test_latest_with_all_ties_keeps_copies(spark):
    staged = ingest_feeds(spark, _lines(spark, CSV, "g.csv"), _lines(spark, JSON, "g.json"))
    kept = latest_events(staged, ties="all")
    # The redelivered quote 12 stays twice; the superseded trade (999.00) is gone.
    assert kept.where("rec_type = 'Q' and event_seq_nb = 12").count() == 2
    assert kept.where("rec_type = 'T' and trade_pr = 999").count() == 0
    assert kept.count() == latest_events(staged).count() + 1
