"""Values at the edges of the feed formats and of the decimal types."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickflow.functions.numeric import exact_mean
from tickflow.jobs import views
from tickflow.operators.market import best_bid_offer
from tickflow.operators.normalize import parse_json_lines

# An invented trade record of the JSON feed.
TRADE = (
    '{"trade_dt":"2025-06-02","file_tm":"2025-06-02 10:00:00.0","event_type":"T","symbol":"AB",'
    '"event_tm":"2025-06-02 09:59:00.0","event_seq_nb":1,"exchange":"NYX","price":10.5}'
)


def test_a_line_is_one_json_object_and_nothing_else(spark):
    bad = [TRADE + " junk", TRADE + TRADE, TRADE + "}", TRADE + "," + TRADE, TRADE + "]", TRADE.replace("06-02\",\"file", "06-02\\n\",\"file")]
    lines = spark.createDataFrame([(t,) for t in [TRADE, f" {TRADE} ", *bad]], "value string")
    kinds = [r.rec_type for r in parse_json_lines(spark, lines).select("value", "rec_type").collect()]
    assert kinds == ["T", "T"] + ["B"] * len(bad)


def test_means_of_the_largest_prices_are_exact(spark):
    cases = [("99999999999999.9999", 1), ("299999999999999.9998", 3), ("-999999999999.0001", 7), ("0.0001", 3)]
    rows = spark.createDataFrame([(Decimal(t), n) for t, n in cases], "total decimal(28,4), n long")
    got = [r[0] for r in rows.select(exact_mean(F.col("total"), F.col("n"), DecimalType(22, 8))).collect()]
    assert got == [(Decimal(t) / n).quantize(Decimal("1e-8"), ROUND_HALF_UP) for t, n in cases]


def test_best_bid_offer_takes_any_number_of_exchanges(spark):
    schema = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, bid_pr decimal(18,4), ask_pr decimal(18,4)"
    quotes = spark.range(100).selectExpr(
        "date'2025-06-02' trade_dt", "'AB' symbol", "concat('X', id) exchange", "timestamp_ntz'2025-06-02 10:00:00' + make_interval(0,0,0,0,0,0,id) event_tm",
        "1 event_seq_nb", "cast(10 as decimal(18,4)) bid_pr", "cast(11 as decimal(18,4)) ask_pr")
    assert sorted(r.bid_exchanges for r in best_bid_offer(quotes).collect()) == list(range(1, 101))
    assert best_bid_offer(spark.createDataFrame([], schema)).count() == 0


def test_quote_movement_by_sql_agrees_with_the_named_tables(spark, sf_small):
    report = views.sql_views(spark, sf_small)
    rows = report.collect()
    assert sum(r.quotes for r in rows) == spark.table("quote_trade_analytical").where("trade_dt is not null and symbol is not null").count()
    assert len({(r.trade_dt, r.symbol) for r in rows}) == len(rows) > 0
