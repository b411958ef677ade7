"""Bucketed time-series operators against brute force on random series.

Times fall on a coarse grid so that ties and exact frame edges (a trade
exactly 30 minutes earlier) are common; several bucket widths exercise the
replicated context rows and the carry between buckets.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickflow.operators import timeline as tl

BASE = dt.datetime(2024, 3, 1, 9, 30)
MIN = 60_000_000

trade = st.tuples(
    st.sampled_from(["AAA", "BBB"]),
    st.integers(min_value=0, max_value=40).map(lambda k: BASE + dt.timedelta(minutes=5 * k)),
    st.integers(min_value=1, max_value=50),
    st.sampled_from(["N", "Q", "Z"]),
    st.integers(min_value=100, max_value=10_000).map(lambda c: Decimal(c) / 100),
)


def brute_moving_avg(rows):
    out = {}
    for sym, t, seq, ex, p in rows:
        frame = [q[4] for q in rows if q[0] == sym and t - dt.timedelta(minutes=30) <= q[1] <= t]
        mean = (sum(frame) / Decimal(len(frame))).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
        out[(sym, t, seq, ex)] = (mean, len(frame))
    return out


def brute_asof(rows, queries):
    out = {}
    for sym, t in queries:
        before = [r for r in rows if r[0] == sym and r[1] <= t]
        if not before:
            out[(sym, t)] = None
            continue
        win = max(before, key=lambda r: (r[1], r[2], r[3]))
        out[(sym, t)] = win[4]
    return out


def unique_keys(rows):
    seen, out = set(), []
    for r in rows:
        if r[:4] not in seen:
            seen.add(r[:4])
            out.append(r)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trade, min_size=1, max_size=40).map(unique_keys),
       task_rows=st.sampled_from([2, 7, 1000]))
def test_moving_average_asof_and_rank_match_brute_force(spark, rows, task_rows):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 1), s, e, t, q, p) for s, t, q, e, p in rows],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, trade_pr decimal(18,4)",
    )
    got = {(r.symbol, r.event_tm, r.event_seq_nb, r.exchange): (r.mov_avg_pr, r.frame_trades)
           for r in tl.moving_avg_price(df, task_rows=task_rows).collect()}
    assert got == brute_moving_avg(rows)

    queries = sorted({(s, BASE + dt.timedelta(minutes=m)) for s in ("AAA", "BBB") for m in range(-5, 210, 10)})
    qdf = spark.createDataFrame([(dt.date(2024, 3, 1), s, t) for s, t in queries],
                                "trade_dt date, symbol string, event_tm timestamp_ntz")
    frames = tl.instant_frames(tl.trade_instants(df), task_rows=task_rows)
    at = {(r.symbol, r.event_tm): r.last_trade_pr
          for r in tl.last_trade_at_instants(frames, qdf, task_rows=task_rows).collect()}
    assert at == brute_asof(rows, queries)

    ranks = {(r.symbol, r.event_tm, r.event_seq_nb, r.exchange): r.time_rank
             for r in tl.rank_by_recency(df, task_rows=task_rows).collect()}
    for s, t, q, e, _ in rows:
        later = sum(1 for r in rows if r[0] == s and r[1] > t)
        assert ranks[(s, t, q, e)] == later + 1
