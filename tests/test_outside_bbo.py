"""Trades outside the best bid and offer, against a brute-force scan of the quotes."""

from __future__ import annotations

from tickflow.jobs import market
from tickflow.jobs.common import eod_classes


def test_trades_outside_bbo_match_brute_force(spark, sf_small):
    trades, quotes = eod_classes(spark, sf_small)
    qs = [q for q in quotes.collect() if q.event_tm is not None]
    expected = set()
    for t in trades.collect():
        if t.event_tm is None or t.trade_pr is None:
            continue
        standing = {}
        for q in qs:
            if q.trade_dt == t.trade_dt and q.symbol == t.symbol and q.event_tm <= t.event_tm:
                key = (q.event_tm, q.event_seq_nb if q.event_seq_nb is not None else -1)
                if q.exchange not in standing or key > standing[q.exchange][0]:
                    standing[q.exchange] = (key, q.bid_pr, q.ask_pr)
        bids = [v[1] for v in standing.values() if v[1] is not None]
        asks = [v[2] for v in standing.values() if v[2] is not None]
        if asks and t.trade_pr > min(asks):
            expected.add((t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, "above_ask"))
        elif bids and t.trade_pr < max(bids):
            expected.add((t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, "below_bid"))
    got = {(r.trade_dt, r.symbol, r.exchange, r.event_tm, r.event_seq_nb, r.side)
           for r in market.trades_outside_bbo(spark, sf_small).collect()}
    assert got == expected
