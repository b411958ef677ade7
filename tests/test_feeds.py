"""Feed normalisation against a line-at-a-time parser written from the feed rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tickflow.jobs import feeds
from tickflow.operators import normalize as n
from tests.helpers import assert_same_rows

DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
TS = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{1,6})\Z")
INT = re.compile(r"^[+-]?[0-9]+\Z")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
BAD = (None, "B", None, None, None, None, None, None, None, None, None, None, "B")


def p_date(s):
    if not isinstance(s, str) or not DATE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def p_ts(s):
    if not isinstance(s, str):
        return None
    m = TS.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int(frac.ljust(6, "0")))
    except ValueError:
        return None


def p_int(s):
    if not isinstance(s, str) or not INT.match(s):
        return None
    v = int(s)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def p_dec(s):
    if not isinstance(s, str) or not DEC.match(s):
        return None
    return _dec(Decimal(s))


def _dec(d):
    try:
        q = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 14 else None


def build(typ, f):
    if typ == "T":
        need = [f["trade_dt"], f["arrival_tm"], f["symbol"], f["event_tm"], f["seq"], f["exchange"], f["price"]]
    else:
        need = [f["trade_dt"], f["arrival_tm"], f["symbol"], f["event_tm"], f["seq"], f["exchange"],
                f["bid_pr"], f["bid_size"], f["ask_pr"], f["ask_size"]]
    if any(v is None for v in need):
        return BAD
    t = typ == "T"
    return (f["trade_dt"], typ, f["symbol"], f["exchange"], f["event_tm"], f["seq"], f["arrival_tm"],
            f["price"] if t else None, None if t else f["bid_pr"], None if t else f["bid_size"],
            None if t else f["ask_pr"], None if t else f["ask_size"], typ)


def csv_line(line):
    x = line.split(",")
    if len(x) < 3 or x[2] not in ("T", "Q"):
        return BAD
    typ = x[2]
    if len(x) < (8 if typ == "T" else 11):
        return BAD
    f = dict(trade_dt=p_date(x[0]), arrival_tm=p_ts(x[1]), symbol=x[3], event_tm=p_ts(x[4]),
             seq=p_int(x[5]), exchange=x[6], price=p_dec(x[7]) if typ == "T" else None,
             bid_pr=p_dec(x[7]) if typ == "Q" else None,
             bid_size=p_int(x[8]) if typ == "Q" else None, ask_pr=p_dec(x[9]) if typ == "Q" else None,
             ask_size=p_int(x[10]) if typ == "Q" else None)
    return build(typ, f)


def j_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return p_int(v)
    if isinstance(v, (int, Decimal, float)):
        try:
            i = int(v)
        except (ValueError, OverflowError):
            return None
        return i if -(2 ** 31) <= i < 2 ** 31 else None
    return None


def j_dec(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return p_dec(v)
    if isinstance(v, int):
        return _dec(Decimal(v))
    if isinstance(v, Decimal):
        return _dec(v)
    return None


def j_text(v):
    return v if isinstance(v, str) else None


def json_line(line):
    try:
        o = json.loads(line, parse_float=Decimal)
    except (ValueError, TypeError):
        return BAD
    if not isinstance(o, dict) or o.get("event_type") not in ("T", "Q"):
        return BAD
    typ = o["event_type"]
    f = dict(trade_dt=p_date(o.get("trade_dt")), arrival_tm=p_ts(o.get("file_tm")), symbol=j_text(o.get("symbol")),
             event_tm=p_ts(o.get("event_tm")), seq=j_int(o.get("event_seq_nb")), exchange=j_text(o.get("exchange")),
             price=j_dec(o.get("price")), bid_pr=j_dec(o.get("bid_pr")), bid_size=j_int(o.get("bid_size")),
             ask_pr=j_dec(o.get("ask_pr")), ask_size=j_int(o.get("ask_size")))
    return build(typ, f)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_csv_feed_matches_line_parser(spark, which):
    from tests.conftest import data_root

    root = f"{data_root()}/{which}"
    lines = spark.read.parquet(f"{root}/csv_lines.parquet").collect()
    expected = [csv_line(r.value) if r.value is not None else BAD for r in lines]
    got = feeds.normalize_csv_feed(spark, root).collect()
    assert_same_rows(got, expected, "csv")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_feed_matches_line_parser(spark, which):
    from tests.conftest import data_root

    root = f"{data_root()}/{which}"
    lines = spark.read.parquet(f"{root}/json_lines.parquet").collect()
    expected = [json_line(r.value) if r.value is not None else BAD for r in lines]
    got = feeds.normalize_json_feed(spark, root).collect()
    assert_same_rows(got, expected, "json")


def test_made_up_lines(spark):
    # Lines made up for the test, covering the edge rules of both formats.
    csv = [
        "2020-08-05,2020-08-05 17:00:00.0,T,AAA,2020-08-05 15:00:00.5,1,NYSE,90.00005",
        "2020-08-05,2020-08-05 17:00:00.0,T,AAA,2020-08-05 15:00:00.0,1,NYSE,90,extra,fields",
        "2020-08-05,2020-08-05 17:00:00.0,Q,AAA,2020-08-05 15:00:00.0,1,NYSE,1,2,3",
        "2020-02-30,2020-08-05 17:00:00.0,T,AAA,2020-08-05 15:00:00.0,1,NYSE,1",
        "2020-08-05,2020-08-05 17:00:00,T,AAA,2020-08-05 15:00:00.0,1,NYSE,1",
        "2020-08-05,2020-08-05 17:00:00.1234567,T,AAA,2020-08-05 15:00:00.0,1,NYSE,1",
        "2020-08-05,2020-08-05 17:00:00.0, T,AAA,2020-08-05 15:00:00.0,1,NYSE,1",
        "2020-08-05,2020-08-05 17:00:00.0,T, aaa ,2020-08-05 15:00:00.0,1.5,NYSE,1",
        "2020-08-05,2020-08-05 17:00:00.0,T, aaa ,2020-08-05 15:00:00.0,7,NYSE,abc",
        "",
        "EOF",
    ]
    js = [
        '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00.0","event_type":"Q","symbol":"\\u0041BC",'
        '"event_tm":"2020-08-06 10:10:00.0","event_seq_nb":"16","exchange":"X","bid_pr":10.00005,'
        '"bid_size":7.5,"ask_pr":"10.10","ask_size":200,"cond":{"a":1}}',
        '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00.0","event_type":"T","symbol":"A",'
        '"event_tm":"2020-08-06 10:10:00.0","event_seq_nb":1,"exchange":"X","price":1,"price":"2.5"}',
        '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00.0","event_type":"T","symbol":"A",'
        '"event_tm":"2020-08-06 10:10:00.0","event_seq_nb":"7.5","exchange":"X","price":1}',
        '{"event_type":"X"}',
        '{"event_type":null}',
        '{"trade_dt":',
        '[1,2]',
        "",
    ]
    c = spark.createDataFrame([(f"c{i}", i + 1, v) for i, v in enumerate(csv)], "file_name string, line_no int, value string")
    j = spark.createDataFrame([(f"j{i}", i + 1, v) for i, v in enumerate(js)], "file_name string, line_no int, value string")
    assert_same_rows(n.normalize_csv_feed(c).collect(), [csv_line(v) for v in csv], "csv made up")
    assert_same_rows(n.normalize_json_feed(spark, j).collect(), [json_line(v) for v in js], "json made up")
    parsed = {(r.file_name): r for r in n.parse_feeds(spark, c, j).collect()}
    assert parsed["c0"].rec_type == "T" and str(parsed["c0"].trade_pr) == "90.0001"
    assert parsed["c6"].rec_type == "B" and not parsed["c6"].malformed
    assert parsed["c7"].malformed and parsed["c9"].malformed
    assert parsed["j0"].bid_size == 7 and parsed["j0"].symbol == "ABC"
    assert str(parsed["j1"].trade_pr) == "2.5000"
    assert parsed["j2"].rec_type == "B"
    assert not parsed["j3"].malformed and not parsed["j4"].malformed
    assert parsed["j5"].malformed and parsed["j6"].malformed
    assert all(r.reject_reason for r in parsed.values() if r.rec_type == "B")


def test_counts_add_up(spark, sf_mid):
    counts = feeds.feed_line_counts(spark, sf_mid).collect()
    assert all(r.trades + r.quotes + r.bad == r.lines for r in counts)
    total = spark.read.parquet(f"{sf_mid}/csv_lines.parquet").count() + spark.read.parquet(f"{sf_mid}/json_lines.parquet").count()
    assert sum(r.lines for r in counts) == total
