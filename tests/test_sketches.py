"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from tickflow.jobs import market
from tickflow.jobs.common import eod_classes, eod


def nearest_rank(values, p):
    values = sorted(values)
    n = len(values)
    pos = min(max(math.ceil(p * n), 1), n)
    return values[pos - 1]


def test_approx_distinct_symbols_within_five_percent(spark, sf_mid):
    trades, _ = eod_classes(spark, sf_mid)
    from pyspark.sql import functions as F

    exact = {(r.trade_dt, r.exchange): r.n for r in
             trades.groupBy("trade_dt", "exchange").agg(F.count_distinct("symbol").alias("n")).collect()}
    got = {(r.trade_dt, r.exchange): r.symbols_est for r in market.approx_distinct_symbols(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_trade_price_quantiles_within_one_percent_rank(spark, sf_mid):
    trades, _ = eod_classes(spark, sf_mid)
    prices = {}
    for r in trades.select("trade_dt", "symbol", "trade_pr").collect():
        prices.setdefault((r.trade_dt, r.symbol), []).append(r.trade_pr)
    for r in market.trade_price_quantiles(spark, sf_mid).collect():
        vals = [float(v) for v in prices[(r.trade_dt, r.symbol)] if v is not None]
        assert r.trades == len(prices[(r.trade_dt, r.symbol)])
        if not vals:
            continue
        for p, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo, hi = nearest_rank(vals, max(p - 0.01, 0)), nearest_rank(vals, min(p + 0.01, 1))
            assert lo <= got <= hi


def test_arrival_lag_quantiles_within_one_percent_rank(spark, sf_mid):
    lags = {}
    for r in eod(spark, sf_mid).select("trade_dt", "event_tm", "arrival_tm").collect():
        lag = None
        if r.event_tm is not None and r.arrival_tm is not None:
            lag = (r.arrival_tm - r.event_tm).total_seconds()
        lags.setdefault(r.trade_dt, []).append(lag)
    for r in market.arrival_lag_quantiles(spark, sf_mid).collect():
        vals = [v for v in lags[r.trade_dt] if v is not None]
        assert r.events == len(lags[r.trade_dt])
        assert abs(r.max_lag_s - max(vals)) < 1e-6
        for p, got in ((0.5, r.p50_lag_s), (0.99, r.p99_lag_s)):
            lo, hi = nearest_rank(vals, max(p - 0.01, 0)), nearest_rank(vals, min(p + 0.01, 1))
            assert lo - 1e-6 <= got <= hi + 1e-6
